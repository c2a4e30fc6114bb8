"""Reading the landed tables and text files, and writing results.

``tables`` reads the landed Parquet tables with declared schemas, ``text``
reads delimited text files as lines with their files and byte offsets, and
``sinks`` writes single CSV files, ordered CSV, text, folders split by a key
and versioned tables.
"""
