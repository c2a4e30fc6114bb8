"""Quality rules whose cutoffs come from labelled texts with a proven risk.

Each rule measures one share of a text (symbols, repeated words, ...) and
rejects the text when the share is above a cutoff. Nobody sets the cutoffs by
hand: labelled texts are counted per length class, and a cutoff is allowed only
if an exact binomial test shows that it rejects at most ``risk`` of the good
texts. Cutoffs of one rule are tested in a fixed sequence, from the mildest on,
stopping at the first failure; the test level is divided by the number of
sequences (rules times length classes). So with probability ``confidence`` every
rule in use keeps its promise in every length class.

Defined cases: a null or empty text has no words and fails the base rule; shares
of a text without words are 0; without labels no cutoff is allowed and only the
base rule rejects; labels that are null or of unknown texts are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.stats import binomial_tail
from popweave.llm.words import (
    NOT_SPACE,
    hash_spans,
    map_batches,
    mix,
    per_text,
    split_words,
    text_of_word,
    text_slices,
    window_hashes,
)
from popweave.session import store_rows

# Shares a rule may reject by, each between 0 and 1, higher being worse.
RULES = ["symbols", "repeated_words", "repeated_lines", "capitals", "punctuation"]
# Every rule tries the same cutoffs, k / STEPS.
STEPS = 50
# Length classes, by the least number of words.
CLASSES = [0, 200, 1000]
MIN_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_PUNCTUATION = np.isin(_BYTE, list(b"!?.,;:\"'()[]{}-_=+/\\~^`@"))
_STARTS_CHAR = (_BYTE & 0xC0) != 0x80
_NOT_NEWLINE = _BYTE != 10


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[:-1]] = same
    return repeated | later, later


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares of each text of an Arrow column."""
    parts: list[dict[str, np.ndarray]] = []
    for texts in text_slices(column):
        words = split_words(texts, NOT_SPACE)
        n_words = np.diff(words.first)
        number = text_of_word(words)
        keys = hash_spans(texts.data, words.starts, words.ends)

        # A word is repeated if a window of three words around it comes twice.
        windows = window_hashes(keys, 3)
        inside = number[2:] == number[: len(windows)] if len(windows) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        twice = at[_again(mix(windows[at] + number[at].astype(np.uint64)))[0]]
        covered = np.zeros(len(keys), bool)
        for k in range(3):
            covered[twice + k] = True

        lines = split_words(texts, _NOT_NEWLINE)
        ink = np.r_[0, np.cumsum(NOT_SPACE[texts.data])]
        filled = ink[lines.ends] > ink[lines.starts]
        line_keys = mix(hash_spans(texts.data, lines.starts, lines.ends) + text_of_word(lines).astype(np.uint64))
        duplicate = np.zeros(len(filled), bool)
        duplicate[filled] = _again(line_keys[filled])[1]

        count = lambda kind: per_text(kind[texts.data], texts.offsets)
        chars = count(_STARTS_CHAR & NOT_SPACE)
        out = {
            "n_words": n_words,
            "word_chars": chars,
            "n_symbols": count(_SYMBOL),
            "n_dup_lines": per_text(duplicate, lines.first),
            "n_repeat_words": per_text(covered, words.first),
        }
        share = lambda part, whole: part / np.maximum(whole, 1)
        parts.append(
            out
            | {
                "symbols": share(out["n_symbols"], chars),
                "repeated_words": share(out["n_repeat_words"], n_words),
                "repeated_lines": share(out["n_dup_lines"], per_text(filled, lines.first)),
                "capitals": share(count(_CAPITAL), chars),
                "punctuation": share(count(_PUNCTUATION), chars),
            }
        )
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the shares of every document; one pass over
    the texts, and no text in the result."""

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = text_counts(batch["text"])
        return pa.record_batch({"doc_id": batch["doc_id"]} | {c: counts[c].astype(np.int64) for c in COUNTS} | {r: counts[r] for r in RULES})

    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in COUNTS), *(f"{r} double" for r in RULES)])
    return docs.select("doc_id", "text").mapInArrow(map_batches(counted), schema)


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _length_class() -> Column:
    return sum((F.col("n_words") >= least).cast("int") for least in CLASSES[1:])


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.005, confidence: float = 0.95) -> np.ndarray:
    """Cutoffs by length class and rule, from the measures of the documents
    that have a quality label. An infinite cutoff means that the rule isn't
    used there.

    Of the cutoffs that pass the test, the mildest one is taken that rejects at
    least 95% of the bad texts which the strictest one would reject: going
    further only costs good texts. All labelled texts are counted; the driver
    gets a table of fixed size."""
    good = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).cast("int").alias("good"))
    # Step k holds the shares that every cutoff below k / STEPS rejects.
    steps = F.array(*[F.least(F.ceil(F.col(r) * STEPS - 1e-9), F.lit(STEPS)).cast("int") for r in RULES])
    counted = (
        measured.where(~base_failed())
        .select("doc_id", _length_class().alias("length_class"), steps.alias("steps"))
        .join(good, "doc_id")
        .select("length_class", "good", F.posexplode("steps").alias("rule", "step"))
        .groupBy("length_class", "rule", "good", "step")
        .count()
    )
    table = np.zeros((len(CLASSES), len(RULES), 2, STEPS + 1), np.int64)
    for *cell, texts in counted.collect():
        table[tuple(cell)] = texts
    level = (1 - confidence) / (len(CLASSES) * len(RULES))
    cutoffs = np.full((len(CLASSES), len(RULES)), np.inf)
    for c in range(len(CLASSES)):
        for r in range(len(RULES)):
            bad, good_texts = table[c, r]
            n, passed = int(good_texts.sum()), []
            for k in range(STEPS - 1, -1, -1):
                if binomial_tail(int(good_texts[k + 1 :].sum()), n, risk) > level:
                    break
                passed.append(k)
            if passed and (most := bad[passed[-1] + 1 :].sum()):
                cutoffs[c, r] = next(k for k in passed if bad[k + 1 :].sum() >= 0.95 * most) / STEPS
    return cutoffs


def within_cutoffs(cutoffs: np.ndarray) -> Column:
    """Whether no share is above the cutoff of its length class."""
    rejected = F.lit(False)
    for c, r in zip(*np.nonzero(np.isfinite(cutoffs))):
        rejected = rejected | ((_length_class() == int(c)) & (F.col(RULES[r]) > float(cutoffs[c, r]) + 1e-9))
    return ~rejected


def verdicts(measured: DataFrame, cutoffs: np.ndarray) -> DataFrame:
    """Every document's counts and whether the rules keep it."""
    return measured.select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & within_cutoffs(cutoffs)).alias("kept")
    )


def keep_good(docs: DataFrame, cutoffs: np.ndarray) -> DataFrame:
    """The documents that the rules keep, with all of their columns."""

    def filtered(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = text_counts(batch["text"])
        limits = cutoffs[np.searchsorted(CLASSES, counts["n_words"], "right") - 1]
        kept = (counts["n_words"] >= MIN_WORDS) & (100 * counts["n_repeat_words"] <= 50 * counts["n_words"])
        for r, rule in enumerate(RULES):
            kept &= counts[rule] <= limits[:, r] + 1e-9
        return batch.filter(pa.array(kept))

    return docs.mapInArrow(map_batches(filtered), docs.schema)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    measured = store_rows(measure(tables.documents(spark, tables_dir)), "text-measures")
    return verdicts(measured, learn_cutoffs(measured, tables.labels(spark, tables_dir)))
