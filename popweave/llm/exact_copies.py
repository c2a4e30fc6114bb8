"""Finding exact copies of texts by giving every text an integer identity.

Texts are equal when they are identical after the letters A to Z are lower-cased.
They are compared by naming their parts:

1. Each text is cut into blocks of ``BLOCK_BYTES`` bytes. The distinct blocks are
   sorted and numbered; a block's number is its name.
2. Two adjacent names form a pair. The distinct pairs are sorted and numbered in
   the same way, which halves the names of every text. A last name without a
   neighbour is paired with ``ALONE``.
3. A text that is down to one name is done: the number of rounds and that name
   are its identity.

Equal parts have one name and different parts have different names, so two texts
have one identity exactly when they are equal; no digest decides. A 64-bit key
stands in for a block where its name is carried back to the texts, so that text is
shuffled once only. Keys that belong to several different blocks are found, and
their blocks are matched by their bytes.

Defined cases: a null text counts as an empty one, and all empty texts are equal.
Of equal texts the row with the largest ``doc_id`` stays, a null being the smallest;
among rows that share it, one stays. Other columns are not looked at.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.session import broadcast_if_small, store_rows

BLOCK_BYTES = 4096
ALONE = -1


def normalised(text: str = "text") -> Column:
    """The text with A to Z in lower case; a null is an empty text."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def cut_into_blocks(text: str = "text", size: int = BLOCK_BYTES) -> Column:
    """The bytes of a text in blocks of ``size``; an empty text is one empty block."""
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
    data = F.col(text).cast("binary")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def name_values(values: DataFrame, *order: str) -> DataFrame:
    """The distinct rows with a number each, in sorted order within every part of
    the table. The numbers are settled once the result is stored."""
    return values.distinct().sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, size: int, key_of: Callable[[Column], Column]) -> DataFrame:
    """``row, place, name`` of every block of ``texts`` (``row, text, keys``)."""
    block = F.explode(cut_into_blocks("text", size)).alias("block")
    blocks = texts.select(block).select(key_of(F.col("block")).alias("key"), "block")
    names = broadcast_if_small(name_values(blocks, "block").select("key", "name"))
    places = texts.select("row", F.posexplode("keys").alias("place", "key"))
    shared = broadcast_if_small(names.groupBy("key").agg(F.count("*").alias("blocks")).where("blocks > 1").select("key"))
    if shared.isEmpty():
        return places.join(names, "key").select("row", "place", "name")
    told_apart = texts.select("row", F.posexplode(cut_into_blocks("text", size)).alias("place", "block"))
    told_apart = told_apart.withColumn("key", key_of(F.col("block"))).join(shared, "key", "left_semi")
    # Names below ALONE are given to no other block.
    exact = store_rows(name_values(told_apart.select("block"), "block").withColumn("name", ALONE - 1 - F.col("name")), "block-names")
    return (
        places.join(shared, "key", "left_anti")
        .join(names, "key")
        .select("row", "place", "name")
        .unionByName(told_apart.join(exact, "block").select("row", "place", "name"))
    )


def identify_texts(texts: DataFrame, size: int = BLOCK_BYTES, key_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``row, rounds, name`` of each row of ``texts`` (``row, text, keys``), where
    equal texts, and only they, agree in the last two."""
    parts = store_rows(
        _name_blocks(texts, size, key_of).join(texts.select("row", F.size("keys").alias("parts")), "row"), "named-parts"
    )
    done, rounds = [], 0
    while True:
        done.append(parts.where("parts = 1").select("row", F.lit(rounds).alias("rounds"), "name"))
        side = lambda which: F.max(F.when(F.col("place") % 2 == which, F.col("name")))
        pairs = (
            parts.where("parts > 1")
            .groupBy("row", F.floor(F.col("place") / 2).alias("place"))
            .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(ALONE)).alias("right"), F.ceil(F.max("parts") / 2).alias("parts"))
        )
        pairs = store_rows(pairs, "pairs")
        if pairs.isEmpty():
            break
        names = broadcast_if_small(name_values(pairs.select("left", "right"), "left", "right"))
        parts = store_rows(pairs.join(names, ["left", "right"]).select("row", "place", "name", "parts"), "named-parts")
        rounds += 1
    identified = done[0]
    for more in done[1:]:
        identified = identified.unionByName(more)
    return identified


def find_copies(docs: DataFrame, size: int = BLOCK_BYTES, key_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row: which row of
    its group of equal texts stays, and how many rows the group has."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", normalised().alias("text"))
    keys = F.transform(cut_into_blocks("text", size), lambda block: key_of(block))
    texts = store_rows(numbered.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), keys.alias("keys"), "text"), "texts")
    described = texts.select("row", "doc_id", "text_sha256")
    identified = store_rows(identify_texts(texts, size, key_of).join(described, "row"), "identified-texts")
    groups = broadcast_if_small(
        identified.groupBy("rounds", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    )
    return identified.join(groups, ["rounds", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents are exact copies, and which one of each group stays."""
    return find_copies(tables.documents(spark, tables_dir))
