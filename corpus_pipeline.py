"""From raw documents to training data, in five stages.

Each stage takes the documents that the one before it kept, and decides by whole
texts. ``run`` stores the result of every stage, so a failure repeats one stage
only and no stage computes another's work again.

Odd rows: a null text counts as empty. Empty texts have no language, so they go in the
first stage; a stage run alone on them treats them as its docstring says. Of repeated
rows one stays. Ids may be null or repeated, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popweave.llm import decontaminate, language_id, near_duplicates, piece_encoding, quality_rules, tables
from popweave.session import store_rows


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language; drop those without a clear one, texts
    without letters among them."""
    return language_id.keep_identified(docs, language_id.learn_trees(language_id.training_texts(docs)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that rules learned from the labelled ones reject, and
    those of fewer than 50 words, empty ones among them."""
    measured = store_rows(quality_rules.measure(docs), "text-measures")
    return quality_rules.keep_good(docs, quality_rules.learn_cutoffs(measured, tables.labels(spark, tables_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; equal rows are copies, texts
    without words are not."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; empty texts hold none."""
    return decontaminate.drop_contaminated(docs, tables.benchmark(spark, tables_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its piece ids; an empty text has none."""
    return piece_encoding.encode_documents(docs, piece_encoding.default_model())


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents."""
    docs = tables.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = store_rows(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
