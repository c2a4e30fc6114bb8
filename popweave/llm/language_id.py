"""Language identification by prediction by partial matching.

For each language a byte context tree of variable order holds how often each
byte followed the one to three bytes before it. A byte that was never seen in a
context escapes to the next shorter one, which costs an escape probability. With
these statistics frozen, every text has an exact code length under every
language; the shortest code wins.

A text is read as lower-case letters with single spaces between the words. All
bytes of a batch are coded at once: four table steps find the tree node of a
byte, whose cost under each language is worked out beforehand.

Defined cases: a null text or one without a letter has language ``und`` and
score 0; equal code lengths go to the first language in alphabetical order;
rows with a null language or key teach nothing; without any training text every
text is ``und``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.words import map_batches, text_slices
from popweave.session import broadcast_if_small

UNDETERMINED = "und"
# Training texts per language, chosen by a hash of their key.
TEXTS_PER_LANGUAGE = 1000
ORDER = 3

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 128) | ((_BYTE >= 97) & (_BYTE <= 122))
_CLEAN = np.where(_LETTER, _BYTE, 32).astype(np.uint8)


class Trees(NamedTuple):
    """The context trees of all languages over common nodes. Node 0 of each
    depth stands for strings that no language has."""

    languages: list[str]
    pairs: np.ndarray  # node of a pair of bytes
    threes: np.ndarray  # node of a pair node and a third byte
    fours: np.ndarray  # node of a node of three and a fourth byte
    costs: list[np.ndarray]  # by string length: bits of the last byte, per language
    escapes: list[np.ndarray]  # by context length: bits of an escape, per language


def _letters(column: pa.Array):
    """Slices of the texts as letters and single spaces: for each, the first
    row, the bytes, the offsets, and the three bytes before each byte (spaces at
    the start of a text)."""
    for texts in text_slices(pc.utf8_lower(column)):
        clean = _CLEAN[texts.data]
        # A space after another, or at the start of a text, is left out.
        after_space = np.r_[True, clean[:-1] == 32][: len(clean)]
        after_space[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        keep = (clean != 32) | ~after_space
        offsets = np.r_[0, np.cumsum(keep)][texts.offsets]
        clean = clean[keep]
        before = []
        for k in range(1, ORDER + 1):
            past = np.full(len(clean), 32, np.uint8)
            past[k:] = clean[:-k]
            for j in range(k):
                edge = offsets[:-1] + j
                past[edge[edge < offsets[1:]]] = 32
            before.append(past)
        yield texts.first_row, clean, offsets, before


def _count_strings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How often each string of four bytes comes in the texts of a language."""
    coded = batch["lang"].dictionary_encode()
    code = coded.indices.to_numpy()
    langs, strings, counts = [], [], []
    for row, clean, offsets, (one, two, three) in _letters(batch["text"]):
        string = (three.astype(np.uint64) << 24) | (two.astype(np.uint64) << 16) | (one.astype(np.uint64) << 8) | clean
        language = np.repeat(code[row : row + len(offsets) - 1], np.diff(offsets)).astype(np.uint64)
        found, count = np.unique((language << 32) | string, return_counts=True)
        langs.append(found >> 32)
        strings.append(found & 0xFFFFFFFF)
        counts.append(count)
    lang = coded.dictionary.take(pa.array(np.concatenate(langs).astype(np.int64)))
    return pa.record_batch({"lang": lang, "string": np.concatenate(strings).astype(np.int64), "n": np.concatenate(counts)})


def training_texts(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` whole texts of each language: those whose keys
    have the lowest hashes. No text is shuffled, and hashes that are far too high
    for their language's size are left out before the ranking, so one task never
    ranks a whole language."""
    keys = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"))
    sizes = broadcast_if_small(keys.groupBy("lang").agg(F.count("*").alias("_size")))
    # The expected number below this bound is twice what is needed, and 50 more.
    low = (F.col("_hash") / 2.0**64 + 0.5) * F.col("_size") <= 2 * per_language + 50
    order = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = keys.join(sizes, "lang").where(low).withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= per_language)
    return docs.select("doc_id", "text", "lang").join(broadcast_if_small(chosen.select("doc_id").distinct()), "doc_id", "left_semi")


def learn_trees(training: DataFrame) -> Trees:
    """Context trees from rows of ``text`` and ``lang``; a bounded training set
    bounds them."""
    counted = training.select("text", "lang").mapInArrow(map_batches(_count_strings), "lang string, string bigint, n bigint")
    rows = counted.groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return Trees([], *[np.zeros(0, np.int32)] * 3, [], [])
    code = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    # The spaces before a text are a context too, though they never count as its bytes.
    strings, n = np.r_[rows["string"].to_numpy(np.int64), 0x20202020], np.r_[rows["n"].to_numpy(np.float64), 0.0]
    code = np.r_[code, 0]

    # Strings of 0 to 4 bytes that end alike, counted per language.
    keys, counts = [], []
    for size in range(ORDER + 2):
        found, at = np.unique(strings & ((1 << 8 * size) - 1), return_inverse=True)
        table = np.zeros((len(found), len(languages)))
        np.add.at(table, (at, code), n)
        keys.append(found)
        counts.append(table)

    unseen = np.full((1, len(languages)), np.log2(256.0))
    costs, escapes = [unseen], []
    for size in range(1, ORDER + 2):
        # The context of a string is its bytes but the last; total and kinds are
        # what followed that context in each language.
        contexts, context = np.unique(keys[size] >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, counts[size])
        np.add.at(kinds, context, counts[size] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            seen = np.log2((total + kinds)[context] / counts[size])
        shorter = costs[size - 1][1:][np.searchsorted(keys[size - 1], keys[size] & ((1 << 8 * (size - 1)) - 1))] if size > 1 else unseen
        cost = np.where(counts[size] > 0, seen, escape[context] + shorter)
        costs.append(np.vstack([np.zeros((1, len(languages))), cost]))
        # By node of the context; a context that only ends texts has no escape.
        by_node = np.zeros((len(keys[size - 1]) + 1, len(languages)))
        at = np.searchsorted(keys[size - 1], contexts)
        known = (at < len(keys[size - 1])) & (keys[size - 1][np.minimum(at, len(keys[size - 1]) - 1)] == contexts)
        by_node[at[known] + 1] = escape[known]
        escapes.append(by_node)

    def steps(size: int) -> np.ndarray:
        parent = np.searchsorted(keys[size - 1], keys[size] >> 8)
        fits = (parent < len(keys[size - 1])) & (keys[size - 1][np.minimum(parent, len(keys[size - 1]) - 1)] == keys[size] >> 8)
        table = np.zeros((len(keys[size - 1]) + 1) * 256, np.int32)
        table[((parent + 1) * 256 + (keys[size] & 255))[fits]] = np.flatnonzero(fits) + 1
        return table

    pairs = np.zeros(1 << 16, np.int32)
    pairs[keys[2]] = np.arange(1, len(keys[2]) + 1)
    single = np.zeros((257, len(languages)))
    single[:256] = escapes[0][1] + unseen
    single[keys[1]] = costs[1][1:]
    costs[1] = single
    alone = np.zeros((256, len(languages)))
    alone[keys[1]] = escapes[1][1:]
    escapes[1] = alone
    return Trees(languages, pairs, steps(3), steps(4), costs, escapes)


def code_lengths(column: pa.Array, trees: Trees) -> np.ndarray:
    """The bits of each text under each language."""
    out = np.zeros((len(column), len(trees.languages)))
    for row, clean, offsets, (one, two, three) in _letters(column):
        last = clean.astype(np.int32)
        context = trees.threes[trees.pairs[three.astype(np.int32) * 256 + two] * 256 + one]
        node = trees.fours[context * 256 + last]
        lost = np.flatnonzero(node == 0)
        rest = _shorter_codes(trees, context[lost], two[lost].astype(np.int32), one[lost].astype(np.int32), last[lost])
        text = np.searchsorted(offsets, lost, "right") - 1
        for i in range(len(trees.languages)):
            sums = np.r_[0.0, np.cumsum(trees.costs[4][:, i][node])]
            bits = sums[offsets[1:]] - sums[offsets[:-1]] + np.bincount(text, rest[:, i], len(offsets) - 1)
            out[row : row + len(bits), i] = bits
    return out


def _shorter_codes(trees: Trees, context: np.ndarray, two: np.ndarray, one: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bits of bytes that no language has seen after the three before them."""
    pair = trees.pairs[two * 256 + one]
    three = trees.threes[pair * 256 + last]
    end = trees.pairs[one * 256 + last]
    by_one = np.where(end[:, None] > 0, trees.costs[2][end], trees.escapes[1][one] + trees.costs[1][last])
    by_two = np.where(three[:, None] > 0, trees.costs[3][three], trees.escapes[2][pair] + by_one)
    return trees.escapes[3][context] + by_two


def identify(column: pa.Array, trees: Trees) -> tuple[pa.Array, np.ndarray]:
    """The language of each text, and its probability given equal chances."""
    has_letter = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))
    if not trees.languages:
        return pa.array([UNDETERMINED] * len(column)), np.zeros(len(column))
    bits = code_lengths(column, trees)
    best = bits.argmin(1)
    score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
    names = pa.array([*trees.languages, UNDETERMINED])
    return names.take(pa.array(np.where(has_letter, best, len(trees.languages)))), np.where(has_letter, score, 0.0)


def predict_languages(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predicted(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = identify(batch["text"], shared.value)
        return pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": language, "score": score})

    return docs.select("doc_id", "text").mapInArrow(map_batches(predicted), "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear, with ``lang`` set to it."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    at = docs.columns.index("lang")

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = identify(batch["text"], shared.value)
        clear = pc.and_(pc.not_equal(language, UNDETERMINED), pa.array(score >= least_score))
        return batch.set_column(at, "lang", language.cast(batch.schema.field(at).type)).filter(clear)

    return docs.mapInArrow(map_batches(kept), docs.schema)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out
    quarter."""
    docs = tables.documents(spark, tables_dir)
    held_out = tables.in_fold("doc_id", 4, 2)
    trees = learn_trees(training_texts(docs.where(~held_out)))
    return predict_languages(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
