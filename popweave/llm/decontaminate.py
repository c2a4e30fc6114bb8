"""Finding benchmark items inside documents.

An item is cut into windows of ten consecutive words. A document is
contaminated where it holds a whole window. The search is a set join that only
looks at necessary words:

1. The words of the items are ordered by how rare they are in all documents.
   A document that holds a window holds the window's rarest word, so that one
   word is the join's prefix.
2. Every document word is probed against the rarest words. A hit says where the
   window would have to start and end; windows that reach beyond the document are
   dropped (length and position bounds), and so are those that no item can have.
3. What is left is joined with the windows of the items by its exact words.

The documents are read once to count words and once to probe them, however many
items there are. All that tasks share are tables of fixed size: counts of words by
hash, and bits that tell which hashes the items have. Where two words or windows
fall on one entry, more candidates reach the join, which alone decides.

Defined cases: a null or empty text has no words and is clean; an item without
words or with a null id is in no document; repeated items count once; an item
shorter than a window is one window; rows with the same key are judged one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.words import LETTER_OR_DIGIT, LOWER, Texts, Words, hash_spans, map_batches, mix, split_words, text_of_word, text_slices
from popweave.session import broadcast_if_small, store_rows

WINDOW = 10
# Sizes of the shared tables, as powers of two: counts of words (8 bytes each), bits
# for the rarest words and bits for the windows.
COUNT_SLOTS = 20
PREFIX_BITS = 24
WINDOW_BITS = 27


class Probe(NamedTuple):
    """What a task knows of the items: bits of the rarest words (alone, and with
    their place), bits of the windows, and the pairs of a rarest word's place and a
    window's size that occur."""

    prefixes: np.ndarray
    windows: np.ndarray
    shapes: list[tuple[int, int]]


def _words(texts: Texts) -> tuple[Texts, Words, np.ndarray]:
    texts = texts._replace(data=LOWER[texts.data])
    words = split_words(texts, LETTER_OR_DIGIT)
    return texts, words, hash_spans(texts.data, words.starts, words.ends)


def _window_keys(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the words of each window."""
    keys = np.zeros(len(start), np.uint64)
    for k in range(size.max(initial=0)):
        keys = np.where(k < size, mix(keys + hashes[np.minimum(start + k, len(hashes) - 1)]), keys)
    return keys


def _placed(prefix: np.ndarray, place: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    """A hash of a rarest word, its place in the window and the window's size."""
    return mix(prefix + np.asarray(place).astype(np.uint64) * np.uint64(1 << 32) + np.asarray(size).astype(np.uint64))


def _spell(texts: Texts, words: Words, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The words of each window with a space between them."""
    word = lambda k: texts.data[words.starts[k] : words.ends[k]].tobytes()
    return pa.array([b" ".join(map(word, range(s, s + n))) for s, n in zip(start.tolist(), size.tolist())], pa.binary()).cast(pa.string())


def count_words(docs: DataFrame) -> np.ndarray:
    """How often words come in all documents, by the last bits of their hash."""

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros(1 << COUNT_SLOTS, np.int64)
        for texts in text_slices(batch["text"]):
            slots = _words(texts)[2] & np.uint64(len(counts) - 1)
            counts += np.bincount(slots.astype(np.int64), minlength=len(counts))
        slot = np.flatnonzero(counts)
        return pa.record_batch({"slot": slot, "n": counts[slot]})

    found = docs.select("text").mapInArrow(map_batches(counted), "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_SLOTS, np.int64)
    counts[np.asarray(found["slot"])] = np.asarray(found["n"])
    return counts


def item_windows(items: DataFrame, counts: np.ndarray, size: int = WINDOW) -> DataFrame:
    """Every distinct window: its ``words``, the ``item_ids`` that have it, its hash,
    and hash and place of its rarest word. With whole windows to be found, one word of
    each is a sufficient prefix."""
    shared = items.sparkSession.sparkContext.broadcast(counts)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for texts in text_slices(batch["text"]):
            texts, words, hashes = _words(texts)
            start, text = np.arange(len(hashes)), text_of_word(words)
            first, end = words.first[text], words.first[text + 1]
            whole = (start == first) | (start + size <= end)
            start, text, n = start[whole], text[whole], np.minimum(size, end - start)[whole]
            inside = start[:, None] + np.arange(size)
            often = shared.value[(hashes & np.uint64(len(shared.value) - 1)).astype(np.int64)]
            rarity = np.where(np.arange(size) < n[:, None], np.append(often, 0)[np.minimum(inside, len(often))], np.iinfo(np.int64).max)
            place = rarity.argmin(1)
            prefix = hashes[start + place]
            out.append(
                pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(pa.array(texts.first_row + text)),
                        "words": _spell(texts, words, start, n),
                        "window": _window_keys(hashes, start, n).view(np.int64),
                        "prefix": prefix.view(np.int64),
                        "placed": _placed(prefix, place, n).view(np.int64),
                        "place": place,
                        "size": n,
                    }
                )
            )
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(map(len, out)) else out[0]

    described = ["window", "prefix", "placed", "place", "size"]
    named = items.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    windows = named.mapInArrow(map_batches(cut, by="text"), "item_id bigint, words string, " + ", ".join(f"{c} bigint" for c in described))
    grouped = windows.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"), *[F.first(c).alias(c) for c in described])
    return store_rows(grouped, "item-windows")


def _bits(hashes: DataFrame, size: int) -> np.ndarray:
    """A table of ``2 ** size`` bits, set where a hash ends in the bit's number."""
    slots = hashes.toDF("hash").select(F.col("hash").bitwiseAND((1 << size) - 1).alias("slot"))
    set_bits = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (size - 6), np.uint64)
    table[np.asarray(set_bits["at"])] = np.asarray(set_bits["bits"]).view(np.uint64)
    return table


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(64 * len(table) - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def build_probe(windows: DataFrame) -> Probe:
    """The tables that tell which document words may belong to a window."""
    prefixes = windows.select(F.explode(F.array("prefix", "placed")))
    shapes = [tuple(r) for r in windows.select("place", "size").distinct().collect()]
    return Probe(_bits(prefixes, PREFIX_BITS), _bits(windows.select("window"), WINDOW_BITS), shapes)


def possible_windows(words: Words, hashes: np.ndarray, probe: Probe) -> tuple[np.ndarray, np.ndarray]:
    """First word and size of each run of words that may be a window of an item."""
    starts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rare = np.flatnonzero(_is_set(probe.prefixes, hashes))
    text = np.searchsorted(words.first, rare, "right") - 1
    first, end = words.first[text], words.first[text + 1]
    for place, size in probe.shapes:
        start = rare - place
        start = start[(start >= first) & (start + size <= end) & _is_set(probe.prefixes, _placed(hashes[rare], place, size))]
        n = np.full(len(start), size)
        found = _is_set(probe.windows, _window_keys(hashes, start, n))
        starts.append(start[found])
        sizes.append(n[found])
    return np.concatenate(starts), np.concatenate(sizes)


def _search(texts: DataFrame, items: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """For ``row, doc_id, text``: ``row, doc_id, n_words`` of every text, and each
    window found as ``row, start, end, item_ids``."""
    windows = item_windows(items, count_words(texts), size)
    shared = texts.sparkSession.sparkContext.broadcast(build_probe(windows))

    def probed(batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row with ``n_words`` for each text, then one for each candidate."""
        out = []
        for texts in text_slices(batch["text"]):
            texts, words, hashes = _words(texts)
            start, n = possible_windows(words, hashes, shared.value)
            text = np.searchsorted(words.first, start, "right") - 1
            counts, own = np.diff(words.first), start - words.first[text]
            rows = batch["row"].slice(texts.first_row, len(counts))
            doc_ids = batch["doc_id"].slice(texts.first_row, len(counts))
            after = lambda values: pa.concat_arrays([pa.nulls(len(counts), values.type), values])
            out.append(
                pa.record_batch(
                    {
                        "row": pa.concat_arrays([rows, rows.take(pa.array(text))]),
                        "doc_id": pa.concat_arrays([doc_ids, pa.nulls(len(start), doc_ids.type)]),
                        "n_words": pa.concat_arrays([pa.array(counts), pa.nulls(len(start), pa.int64())]),
                        "start": after(pa.array(own)),
                        "end": after(pa.array(own + n)),
                        "words": after(_spell(texts, words, start, n)),
                    }
                )
            )
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    schema = "row bigint, doc_id bigint, n_words bigint, start bigint, end bigint, words string"
    seen = store_rows(texts.select("row", "doc_id", "text").mapInArrow(map_batches(probed, by="text"), schema), "window-candidates")
    # The windows are sized apart from the join, so that a passage that many
    # documents share is split or not shuffled.
    known = broadcast_if_small(windows.select("words", "item_ids"))
    found = seen.where(F.col("words").isNotNull()).join(known, "words").select("row", "start", "end", "item_ids")
    return seen.where(F.col("n_words").isNotNull()).select("row", "doc_id", "n_words"), found


def _covered(spans: str) -> Column:
    """How many words lie inside any of the spans."""
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done, span):
        more = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(done["end"], span["start"]))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), none, add, lambda done: done["n"])


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every document: its words, those
    inside any window found, and the items that have such windows."""
    counted, found = _search(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), items, size)
    merged = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"), F.collect_set("item_ids").alias("item_ids"))
    hits = broadcast_if_small(merged.select("row", _covered("spans").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids")))
    return counted.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item, with all columns."""
    numbered = store_rows(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-texts")
    _, found = _search(numbered.select("row", "doc.doc_id", "doc.text"), items, size)
    return numbered.join(broadcast_if_small(found.select("row").distinct()), "row", "left_anti").select("doc.*")


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which;
    the items are given as a digest of their sorted ids."""
    found = find_passages(tables.documents(spark, tables_dir), tables.benchmark(spark, tables_dir))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
