"""Joining documents that share most of their five-word runs.

Two texts are linked when the Jaccard similarity of their sets of word runs is at
least a threshold. Links, and the groups they form, are found in these steps:

1. Texts with equal sets form one class. Only one member of each goes on, so
   copies are never compared with each other.
2. Every class has a MinHash signature. Classes that agree on four values in a
   row are candidates; of 24 such bands, a pair at 0.8 shares none with
   probability 3e-6.
3. Candidates are compared a few MinHash values at a time. A pair is dropped as
   soon as the posterior probability that it reaches the threshold falls below
   a tolerance.
4. The sets of the rest are compared exactly.

Pairs are never stored. Classes meet in units of bounded size: a crowded bucket is
dealt into blocks, and each pair of blocks is a unit. Units that hold candidates get
the sets of these classes, and compare them where they are. A pair is handled only in
the first band it shares, so the links that each unit counts add up.

Rows are told apart by a number of their own, never by ``doc_id``. Defined cases: a text
of fewer than five words is one run; a text without words (or null) links to nothing;
equal rows are copies like any others; a group goes by its least ``doc_id``, and by null
only if it has no other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.stats import binomial_tail
from popweave.llm.words import LETTER_OR_DIGIT, LOWER, hash_spans, map_batches, mix, split_words, text_slices, window_hashes
from popweave.session import broadcast_if_small, store_rows

RUN = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
VALUES = BANDS * BAND_ROWS
COMPARED_AT_ONCE = 16
# Chance of dropping a pair that does reach the threshold.
TOLERANCE = 1e-6
# Classes, and bytes of their sets, in one block of a crowded bucket.
BLOCK_CLASSES = 256
BLOCK_BYTES = 16 << 20

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**32, (VALUES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (VALUES, 1), dtype=np.uint32)


def run_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct word runs of each text, as hashes."""
    for texts in text_slices(column):
        data = LOWER[texts.data]
        words = split_words(texts._replace(data=data), LETTER_OR_DIGIT)
        hashes = hash_spans(data, words.starts, words.ends)
        runs = window_hashes(hashes, RUN)
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= RUN:
                own = np.sort(runs[a : b - RUN + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            else:
                yield window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signature(runs: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, 16 bits of each."""
    low = np.full(VALUES, 2**32 - 1, np.uint32)
    values = (runs >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (values[at : at + 4096] * _FACTORS + _SHIFTS).min(1), out=low)
    return (mix(low.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, sizes, signatures = [], [], []
    for row, runs in zip(batch["row"].to_pylist(), run_sets(batch["text"])):
        # Equal sets have equal sums under two hashes; a text without words is
        # known by its row alone.
        keys.append(np.array([runs.sum(), mix(runs).sum()], np.uint64).tobytes() if len(runs) else b"%020d" % row)
        sizes.append(len(runs))
        signatures.append(signature(runs).tobytes() if len(runs) else None)
    return pa.record_batch(
        {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "set_key": pa.array(keys, pa.binary()),
            "runs": pa.array(sizes, pa.int64()),
            "signature": pa.array(signatures, pa.binary()),
        }
    )


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After how many values compared, how many must have matched. With any
    similarity equally likely beforehand, the posterior probability of reaching
    the threshold after m of n matches is that of at most m successes in n + 1
    trials at the threshold."""
    steps = range(COMPARED_AT_ONCE, VALUES + 1, COMPARED_AT_ONCE)
    return {n: next(m for m in range(n + 1) if binomial_tail(m, n + 1, similarity) >= tolerance) for n in steps}


def _whole_units(batches: Iterator[pa.RecordBatch], limit: int = 4096, size: int = 64 << 20) -> Iterator[pa.Table]:
    """Rows sorted by ``unit``, in tables that never split a unit and otherwise end
    after ``limit`` rows or ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < limit and sum(b.nbytes for b in held) < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        unit = np.asarray(table["unit"])
        last = int(np.searchsorted(unit, unit[-1]))
        if last:
            yield table.slice(0, last)
        held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _by_unit(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches):
            yield work(table)

    return rows.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(run, schema)


def _candidate_pairs(table: pa.Table, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that may reach the threshold, by their signatures."""
    unit, ids, band, block, across = (np.asarray(table[c]) for c in ("unit", "node", "band", "block", "across"))
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
    bands = values.view(np.uint64)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    first = np.arange(len(unit) - 1)
    for apart in range(1, len(unit)):
        first = first[first + apart < len(unit)]
        first = first[unit[first] == unit[first + apart]]
        if not len(first):
            break
        a, b = first, first + apart
        fits = (~across[a] | (block[a] != block[b])) & (ids[a] != ids[b])
        a, b = a[fits], b[fits]
        fits = (bands[a] == bands[b]).argmax(1) == band[a]
        a, b = a[fits], b[fits]
        matches = np.zeros(len(a), np.int64)
        for n, enough in least.items():
            part = slice(n - COMPARED_AT_ONCE, n)
            matches += (values[a, part] == values[b, part]).sum(1)
            alive = matches >= enough
            a, b, matches = a[alive], b[alive], matches[alive]
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _with_candidates(least: dict[int, int]):
    """Keeps the rows of a unit that have a partner in it."""

    def work(table: pa.Table) -> pa.RecordBatch:
        kept = table.take(pa.array(np.union1d(*_candidate_pairs(table, least)))).combine_chunks()
        return kept.to_batches()[0] if kept.num_rows else pa.RecordBatch.from_pylist([], kept.schema)

    return work


def _verify(similarity: float, least: dict[int, int]):
    def verified(table: pa.Table) -> pa.RecordBatch:
        """The exact links of each class in its unit: how many documents they
        lead to, and the least class that they connect it with."""
        ids, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        sets = [np.frombuffer(s, np.uint64) for s in table["runs"].to_pylist()]
        left, right = _candidate_pairs(table, least)
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        links, root = np.zeros(len(ids), np.int64), list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in np.unique(left).tolist():
            own, others = sets[i], right[np.searchsorted(left, i) : np.searchsorted(left, i, "right")]
            for at in range(0, len(others), 64):
                group = others[at : at + 64]
                sizes = np.array([len(sets[j]) for j in group])
                runs = np.concatenate([sets[j] for j in group])
                hit = own[np.minimum(np.searchsorted(own, runs), len(own) - 1)] == runs
                shared = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
                for j in group[shared >= similarity * (len(own) + sizes - shared) - 1e-9].tolist():
                    links[i] += copies[j]
                    links[j] += copies[i]
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
        linked = np.flatnonzero(links)
        return pa.record_batch({"node": ids[linked], "links": links[linked], "root": ids[[find(i) for i in linked.tolist()]].astype(np.int64)})

    return verified


def connected(edges: DataFrame) -> DataFrame:
    """Each node of a graph with the least node it is connected to, ``node,
    root``, from rows of ``node, root`` that state any links. Every round hangs
    neighbours on the least node around (first the larger ones, then the smaller
    ones), until only stars are left; rounds grow with the logarithm of the
    longest chain."""
    edges = store_rows(edges.where("node != root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        # Sized apart from the join, so that a node with many links is split or not shuffled.
        least = broadcast_if_small(both.groupBy("node").agg(F.min("root").alias("least")))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        larger = larger.where("node != root").distinct()
        least = broadcast_if_small(larger.groupBy("node").agg(F.min("root").alias("least")))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
        edges = store_rows(smaller.select("e.*").where("node != root").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def _numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """Some columns of ``docs`` with a number for each row, stored so that every later
    step sees the same numbers."""
    return store_rows(docs.select(F.monotonically_increasing_id().alias("row"), *columns), "numbered-texts")


def link_rows(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, text_id, n_links, kept`` and ``row`` of every row of ``texts``
    (``row, doc_id, text``): the key of its group, the key of those with an equal set of
    word runs, to how many other rows it is linked, and whether it is the one of its
    group that stays."""
    least = least_matches(similarity)
    shared = store_rows(
        texts.mapInArrow(map_batches(_sketch), "row bigint, doc_id bigint, set_key binary, runs bigint, signature binary"), "sketches"
    )
    # A null key comes last. A class goes by the row of its first member.
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = shared.groupBy("set_key").agg(
        F.min(member).alias("first"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("runs", "signature")]
    )
    classes = store_rows(classes.withColumn("node", F.col("first.row")), "text-classes")
    signed = classes.where(F.col("signature").isNotNull())
    # A band's bytes are eight of the signature's, so equal bands are equal keys.
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = signed.select("node", "runs", band.alias("band"), "signature").select(
        "node", "runs", "band", F.expr(f"substring(signature, band * {2 * BAND_ROWS} + 1, {2 * BAND_ROWS})").alias("value")
    )
    crowded = (
        banded.groupBy("band", "value")
        .agg(F.count("*").alias("n"), F.sum("runs").alias("size"))
        .where("n > 1")
        .select("band", "value", F.greatest(F.ceil(F.col("n") / BLOCK_CLASSES), F.ceil(F.col("size") * 8 / BLOCK_BYTES)).cast("int").alias("blocks"))
    )
    dealt = banded.join(crowded, ["band", "value"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = met.select(
        F.xxhash64("band", "value", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        "node",
        "band",
        "block",
        (F.col("block") != F.col("other")).alias("across"),
    )
    unit_schema = "unit bigint, node bigint, band int, block int, across boolean, signature binary"
    signed_units = units.join(signed.select("node", "signature"), "node").select("unit", "node", "band", "block", "across", "signature")
    candidates = store_rows(_by_unit(signed_units, _with_candidates(least), unit_schema), "candidates")

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"node": batch["row"], "runs": pa.array([s.tobytes() for s in run_sets(batch["text"])], pa.binary())})

    wanted = broadcast_if_small(candidates.select(F.col("node").alias("row")).distinct())
    found = texts.select("row", "text").join(wanted, "row", "left_semi").mapInArrow(map_batches(sets), "node bigint, runs binary")
    members = candidates.join(found, "node").join(signed.select("node", "copies"), "node")
    links = store_rows(_by_unit(members, _verify(similarity, least), "node bigint, links bigint, root bigint"), "verified-links")
    groups = connected(links.select("node", "root"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    described = store_rows(
        classes.select("set_key", "node", "first", "copies")
        .join(counted, "node", "left")
        .join(groups, "node", "left")
        .select("set_key", F.when(F.col("links") > 0, F.coalesce("root", "node")).alias("root"), "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "described-classes",
    )
    leading = broadcast_if_small(described.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("first").alias("leader")))
    led = described.join(leading, "root", "left").select("set_key", "first", F.coalesce("leader", "first").alias("leader"), "n_links")
    return shared.select("row", "doc_id", "set_key").join(led, "set_key").select(
        "row",
        "doc_id",
        F.col("leader.doc_id").alias("class_id"),
        F.col("first.doc_id").alias("text_id"),
        "n_links",
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def link_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, text_id, n_links, kept`` of every document (see ``link_rows``)."""
    return link_rows(_numbered(docs, F.col("doc_id"), F.col("text")), similarity).drop("row")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near copies, and of each group the one with the
    least key, with all columns."""
    numbered = _numbered(docs, F.struct(*docs.columns).alias("doc"))
    linked = link_rows(numbered.select("row", "doc.doc_id", "doc.text"), similarity)
    surplus = broadcast_if_small(linked.where(~F.col("kept")).select("row"))
    return numbered.join(surplus, "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group and the number of near copies of every document."""
    return link_documents(tables.documents(spark, tables_dir))
