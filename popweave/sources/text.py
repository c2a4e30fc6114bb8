"""Reading landed delimited text files as one row per line, with byte offsets.

Spark's text source yields lines but not where they start. The offsets are
rebuilt without sending the text anywhere:

1. Files are read with ``\\n`` as the only line separator, so each row (a
   *chunk*) is followed by exactly one byte in the file and its length in the
   file is ``octet_length + 1``. A CR before that LF, or a CR alone, stays in
   the chunk and is split off in step 4, which handles LF, CR LF and CR ends.
2. Within one file split, chunks arrive in file order inside one task; a
   running byte sum computed where the rows are (an Arrow pass over each
   partition, vectorized, without any shuffle of the text) gives each chunk's
   offset from the first chunk of its split.
3. A small file is one split and is read once. The splits of a larger file hold
   consecutive runs of its lines, so the first chunk of a split starts where the
   chunks of all earlier splits end: a small table with one row per split (its block
   start and byte total) gives that base.
4. Each chunk is cut at CR into lines; a trailing empty piece after a final CR
   belongs to a CR LF end and is not a line.

The line reader drops a UTF-8 byte-order mark (U+FEFF) at the start of a
file. Such a file is recognised by its size: the chunks then account for 3
bytes less than the file holds (2 less when the last line has no LF), so the
offsets of all lines after the first are moved by the mark's 3 bytes. The
first line keeps offset 0 and its text comes back without the mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popweave.session import broadcast_if_small


def _starts(column: pa.Array) -> np.ndarray:
    """Where a value differs from the one before it."""
    changed = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
    return np.r_[True, changed.to_numpy(zero_copy_only=False)]


def _offsets_within_splits(whole_bytes: int):
    """The per-partition pass adding ``_before``: the bytes of the earlier
    chunks of the same split in this partition. Chunks of a split are
    contiguous and in file order, and a split never spans two partitions, so
    one running sum per partition, restarted at every change of split and
    carried across Arrow batches, is enough. A file of up to ``whole_bytes`` is one
    split; its chunks are held back until all are there, which tells whether it has a
    byte-order mark (``_mark``, null for larger files)."""

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, carried, held = None, 0, None
        for batch in chain(batches, [None]):
            parts = [b for b in (held, batch) if b is not None and b.num_rows]
            held = None
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            file_starts = _starts(rows.column("_file"))
            last_file = int(np.flatnonzero(file_starts)[-1])
            if batch is not None and rows.column("_file_size")[last_file].as_py() <= whole_bytes:
                rows, held = rows.slice(0, last_file), rows.slice(last_file)
                file_starts = file_starts[:last_file]
                if not rows.num_rows:
                    continue
            sizes = pc.add(pc.binary_length(rows.column("_chunk")), 1).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = file_starts | _starts(rows.column("_block"))
            exclusive = np.cumsum(sizes) - sizes
            run = np.cumsum(starts) - 1
            before = exclusive - exclusive[np.flatnonzero(starts)][run]
            key = lambda i: (rows.column("_file")[i].as_py(), rows.column("_block")[i].as_py())
            if key(0) == last_key:
                before[run == 0] += carried
            last_key = key(rows.num_rows - 1)
            carried = int(before[-1] + sizes[-1])
            file_sizes = rows.column("_file_size").to_numpy()
            totals = np.add.reduceat(sizes, np.flatnonzero(file_starts))[np.cumsum(file_starts) - 1]
            marks = np.where(np.isin(file_sizes - totals, (2, 3)), 3, 0)
            yield rows.append_column("_before", pa.array(before, pa.int64())).append_column(
                "_mark", pa.array(marks, pa.int32(), mask=file_sizes > whole_bytes)
            )

    return add_offsets


def _smallest_split(spark: SparkSession) -> int:
    """Files up to this many bytes are never split."""
    sizes = []
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)b?", spark.conf.get(setting).strip().lower()).groups()
        sizes.append(int(number) << 10 * " kmgtp".index(unit or " "))
    return min(sizes)


def read_text_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """All lines of the text files under ``path`` (recursively), blank lines
    included, as ``file, byte_offset, value``. ``file`` is the file's full path, or
    its path below ``relative_to`` when that folder is given."""
    whole_bytes = _smallest_split(spark)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    chunks = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_file_size"),
        F.col("value").alias("_chunk"),
    )
    placed = chunks.mapInArrow(
        _offsets_within_splits(whole_bytes),
        "_file string, _block bigint, _file_size bigint, _chunk string, _before bigint, _mark int",
    )

    earlier_splits = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("_file")
    missing = F.max("_file_size").over(whole_file) - F.sum("_size").over(whole_file)
    # Only larger files are read for this: the filter drops the others by their size.
    bases = (
        chunks.where(F.col("_file_size") > whole_bytes)
        .groupBy("_file", "_block")
        .agg(F.sum(F.octet_length("_chunk") + 1).alias("_size"), F.max("_file_size").alias("_file_size"))
        .select(
            "_file",
            "_block",
            F.coalesce(F.sum("_size").over(earlier_splits), F.lit(0)).alias("_base"),
            F.when(missing.isin(2, 3), F.lit(3)).otherwise(F.lit(0)).alias("_file_mark"),
        )
    )
    located = placed.join(broadcast_if_small(bases), ["_file", "_block"], "left").withColumns(
        {"_base": F.coalesce("_base", F.lit(0)), "_mark": F.coalesce("_mark", "_file_mark")}
    )

    pieces = F.split(F.col("_chunk"), "\r", -1)
    pieces = F.when(F.col("_chunk").endswith("\r"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    lines = located.select(
        "_file",
        "_mark",
        (F.col("_base") + F.col("_before")).alias("_chunk_offset"),
        F.posexplode(pieces).alias("_i", "value"),
        pieces.alias("_pieces"),
    )
    # Offset of piece i inside its chunk: the bytes of the pieces before it,
    # each followed by its one-byte CR.
    inner = F.aggregate(
        F.slice(F.col("_pieces"), 1, F.col("_i")),
        F.lit(0).cast("long"),
        lambda acc, p: acc + F.octet_length(p) + 1,
    )
    # Spark gives paths in URL form, where only a space may be written as a plus.
    file_col = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    if relative_to is not None:
        root = relative_to.rstrip("/")
        file_col = F.regexp_replace(file_col, "^.*?\\Q" + root + "\\E/", "")
    offset = F.col("_chunk_offset") + F.when(F.col("_i") > 0, inner).otherwise(F.lit(0))
    return lines.select(
        file_col.alias("file"),
        (offset + F.when(offset > 0, F.col("_mark")).otherwise(F.lit(0))).cast("long").alias("byte_offset"),
        "value",
    )
