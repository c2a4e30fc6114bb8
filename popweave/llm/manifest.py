"""A Merkle manifest of a table of documents: one digest that vouches for every row,
and for each row the proof that it belongs to it.

Every document is a leaf: the SHA-256 of its columns. The leaves of a source, in
order of ``doc_id``, form a tree in which every ``FANOUT`` consecutive nodes have one
parent; the roots of the sources, in order of source, form another tree, whose root
covers the whole table. A changed, missing or added row changes its leaf, the root
of its source and the root of all, while the other sources keep theirs.

Each level is one grouped pivot: conditional aggregates spread the children of a
parent over ``FANOUT`` slot columns. Hashing the slots in order gives the parent, and
the slots without a child's own are the siblings that its proof needs. Positions
come from a distributed sort, so no source has to fit into one task.

Defined cases: nulls are part of a leaf and sort first; rows with one ``doc_id`` are
ordered by their digest; columns other than the five of a document are not covered;
an empty table has no root and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.operators.relational import number_rows
from popweave.session import broadcast_if_small, store_rows

FANOUT = 3
COVERED = ["doc_id", "source", "lang", "n_chars", "text"]
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
# The digests before and after a node in its run, for each level from the node up.
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256, in hexadecimal digits, of texts one after the other; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(**replaced: Column) -> Column:
    """The digest of a document; each value is preceded by its length in bytes, so
    no two documents are written alike. Columns can be replaced."""
    values = [replaced.get(name, F.col(name)).cast("string") for name in COVERED]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def grow(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The levels of parents over ``nodes`` (``tree, place, size, node, item``), one row
    per parent with its children in slots. ``size`` is the number of nodes that the
    tree has on a level, at most ``largest``. Trees of one node have no parents."""
    levels = []
    while largest > 1:
        child = F.struct("node", "item")
        slots = [F.max(F.when(F.col("place") % FANOUT == i, child)).alias(slot) for i, slot in enumerate(SLOTS)]
        parents = (
            nodes.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.ceil(F.max("size") / FANOUT).alias("size"), *slots)
            .withColumn("node", digest(*[F.col(f"{slot}.node") for slot in SLOTS]))
        )
        levels.append(store_rows(parents, "manifest-level"))
        nodes = levels[-1].withColumn("item", F.lit(None).cast(nodes.schema["item"].dataType))
        largest = -(-largest // FANOUT)
    return levels


def roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, node``: the one node that each tree ends in."""
    found = nodes.where("size = 1").select("tree", "node")
    for level in levels:
        found = found.unionByName(level.where("size = 1").select("tree", "node"))
    return found


def paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, node, item, path`` of every node at the foot of its tree, where ``path``
    has its siblings from its own level up to the root."""
    nothing = F.array().cast(PATH)
    above = None
    for level in reversed(levels):
        if above is None:
            placed = level.withColumn("path", nothing)
        else:
            known = above.select("tree", "place", "path")
            placed = level.join(known, ["tree", "place"], "left").withColumn("path", F.coalesce("path", nothing))
        children = []
        for i, slot in enumerate(SLOTS):
            siblings = [F.concat_ws("", *[F.col(f"{s}.node") for s in part]) for part in (SLOTS[:i], SLOTS[i + 1 :])]
            own = F.array(F.struct(siblings[0].alias("before"), siblings[1].alias("after")))
            children.append(
                F.struct(
                    (F.col("place") * FANOUT + i).alias("place"),
                    F.col(f"{slot}.node").alias("node"),
                    F.col(f"{slot}.item").alias("item"),
                    F.concat(own, F.col("path")).alias("path"),
                )
            )
        above = placed.select("tree", F.inline(F.array(*children))).where(F.col("node").isNotNull())
    lone = nodes.where("size = 1").select("tree", "node", "item", nothing.alias("path"))
    return lone if above is None else above.select("tree", "node", "item", "path").unionByName(lone)


def fold(node: Column, path: Column) -> Column:
    """The root that a node and its siblings lead to."""
    return F.aggregate(path, node, lambda below, level: digest(level["before"], below, level["after"]))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """The rows of ``leaves`` (``source, doc_id, leaf, item``) as ``leaf, item, subroot,
    root, path``. ``item`` is any value that is to travel with a leaf."""
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()]
    numbered = number_rows(store_rows(leaves, "leaves"), order)
    sources = broadcast_if_small(numbered.groupBy("source").agg(F.min("pos").alias("tree"), F.count("*").alias("size")))
    sizes = sources.agg(F.count("*"), F.max("size")).first()
    of_source = sources.withColumnRenamed("source", "_source")
    nodes = numbered.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("pos") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("node"), "item"
    )
    levels = grow(nodes, sizes[1] or 0)

    # Sources are numbered by their first leaf, so they keep their order.
    tops = number_rows(roots(nodes, levels), [F.col("tree").asc()]).select(
        F.lit(0).alias("tree"), (F.col("pos") - 1).alias("place"), F.lit(sizes[0]).alias("size"), "node", F.col("tree").alias("item")
    )
    top_levels = grow(tops, sizes[0])
    root = roots(tops, top_levels).first()
    of_tree = broadcast_if_small(
        paths(tops, top_levels).select(F.col("item").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("path_above"))
    )
    return paths(nodes, levels).join(of_tree, "tree").select(
        F.col("node").alias("leaf"),
        "item",
        "subroot",
        F.lit(root["node"] if root else None).cast("string").alias("root"),
        F.concat("path", "path_above").alias("path"),
    )


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def check_copies(docs: DataFrame, tampered: Column, text: Column) -> DataFrame:
    """The manifest of ``docs``, held against a copy in which the rows marked by
    ``tampered`` have another ``text``: per document its leaf, subroot, root and the
    digest of its proof, the root that the copy's row leads to, and whether it is
    the manifest's."""
    copied = F.when(tampered, leaf_digest(text=text))
    leaves = docs.select("source", "doc_id", leaf_digest().alias("leaf"), F.struct("doc_id", copied.alias("copied")).alias("item"))
    proofs = with_proofs(leaves)
    return proofs.select(
        "item.doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("item.copied", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a copy whose rows lost their line ends
    where the CRC-32 of ``doc_id`` is even."""
    docs = tables.documents(spark, tables_dir)
    return check_copies(docs, tables.in_fold("doc_id", 2, 0), F.replace("text", F.lit("\n"), F.lit("")))
