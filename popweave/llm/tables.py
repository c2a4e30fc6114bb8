"""Readers for the text tables, and the folds that hold rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.sources.tables import read_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their language and source as delivered (either may be wrong)."""
    return read_table(spark, tables_dir, "documents", DOCUMENTS_SCHEMA)


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation items that must not appear in training texts."""
    return read_table(spark, tables_dir, "benchmark", "item_id bigint, text string")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgements of some documents: good quality (1) or not, toxic (1) or not."""
    return read_table(spark, tables_dir, "labels", "doc_id bigint, quality int, toxic int")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web pages."""
    return read_table(spark, tables_dir, "pages", "page_id bigint, url string, html string")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors that stand for texts."""
    return read_table(spark, tables_dir, "embeddings", "vec_id bigint, embedding array<float>, label int")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` parts by the CRC-32 of its
    key, so the same row is held out wherever it appears. A null key is in
    no part."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
