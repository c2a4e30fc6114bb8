"""Scoring texts by a language model that needs no fixed segmentation.

A word's probability is the sum over all ways to cut it into pieces (``pieces``). The
pieces are those of an existing subword vocabulary, with scores fitted to the training
texts, and the words of these texts, each a piece of its own. Such a word has its
discounted share of all training words; what the discount frees goes to the vocabulary's
pieces, which spell every word, known or not. How likely a text is to end after a
word is learned from the training texts as well.

A word's probability depends on the word alone, so it is worked out once per distinct
word of the corpus, not once per occurrence. Words above a fixed share of all
words, of which there can only be so many, are shared with every task; all
others are joined by word, so no key of the join is hot.

Defined cases: a null or empty text is its end token alone; without training
texts the pieces keep their scores, and a text ends after a word or goes on with equal
chance; rows with the same key are scored one by one.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.pieces import Pieces, best_pieces, load_pieces, total_likelihood
from popweave.llm.words import (
    LOWER,
    NOT_SPACE,
    distinct_strings,
    hash_spans,
    map_batches,
    per_text,
    split_words,
    text_slices,
)
from popweave.session import store_rows

# What each training word gives up of its count, for the words that the texts lack.
DISCOUNT = 0.75
# How often the scores of the pieces are fitted; a third time gains less than 0.02 per word.
FITS = 2
# Weight of the vocabulary's own scores beside the fitted ones.
OWN_WEIGHT = 0.01
# Words that make up more than one in so many are shared with every task.
COMMON_SHARE = 1 << 20
PIECE_MODEL = "piece_bpe_32k.model"
_SLICE = 8 << 20


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The distinct words of a batch: how often they come in training texts, and
    in all texts."""
    out = []
    learns = np.asarray(batch["learns"])
    for texts in text_slices(batch["text"], _SLICE):
        data = LOWER[texts.data]
        words = split_words(texts, NOT_SPACE)
        code, spelled = distinct_strings(data[NOT_SPACE[data]], np.r_[0, np.cumsum(words.ends - words.starts)])
        weight = np.repeat(learns[texts.first_row : texts.first_row + len(texts.offsets) - 1], np.diff(words.first))
        seen = np.bincount(code[weight], minlength=len(spelled))
        out.append(pa.record_batch({"word": spelled.cast(pa.binary()), "n": seen, "n_all": np.bincount(code, minlength=len(spelled))}))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(map(len, out)) else out[0]


def _with_space(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the words, each after a space."""
    words = words.cast(pa.large_binary())
    borders = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    offsets = borders - borders[0] + np.arange(len(borders))
    data = np.full(offsets[-1], 32, np.uint8)
    inner = np.ones(len(data), bool)
    inner[offsets[:-1]] = False
    data[inner] = np.frombuffer(words.buffers()[2], np.uint8)[borders[0] : borders[-1]]
    return data, offsets


def fit_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """The vocabulary with scores fitted to the distinct words of the training texts: each
    is cut in its most probable way, and the pieces are counted, again with the scores
    that this gives. The vocabulary's own scores keep a little weight, so that every
    piece stays possible."""
    own = np.where(pieces.scores < 0, np.exp(pieces.scores), 0)
    for _ in range(FITS):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def used(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            counts = np.bincount(best_pieces(*_with_space(batch["word"]), shared.value)[0])
            return pa.record_batch({"piece": np.flatnonzero(counts), "n": counts[counts > 0]})

        counted = words.where(F.col("n") > 0).select("word").mapInArrow(map_batches(used), "piece bigint, n bigint")
        counts = np.zeros(len(own))
        for piece, n in counted.groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] = n
        if not counts.any():
            break
        share = counts / counts.sum() + OWN_WEIGHT * own / own.sum()
        pieces = pieces._replace(scores=np.log(np.maximum(share / share.sum(), 1e-30)))
    return pieces


def word_table(docs: DataFrame, learns, pieces: Pieces) -> DataFrame:
    """Every distinct word of all documents: ``word``, ``n`` in training texts,
    ``n_all`` in all, and ``spelled``, the natural logarithm of its probability,
    summed over all ways to cut it into pieces of the fitted vocabulary."""
    counted = docs.select("text", learns.alias("learns")).mapInArrow(map_batches(_count_words), "word binary, n bigint, n_all bigint")
    words = store_rows(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "word-counts")
    shared = docs.sparkSession.sparkContext.broadcast(fit_pieces(words, pieces))

    def spelled(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("spelled", pa.array(total_likelihood(*_with_space(batch["word"]), shared.value)))

    return store_rows(words.mapInArrow(map_batches(spelled), "word binary, n bigint, n_all bigint, spelled double"), "word-chances")


def score_texts(docs: DataFrame, learns, pieces: Pieces) -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known, train_tokens, base_score`` and
    ``score``, the log10 probability of its words and end under the model.
    ``learns`` tells the training texts. ``base_score`` takes the smoothed shares of
    words in them instead, with no way to spell unknown words."""
    words = word_table(docs, learns, pieces)
    ends = docs.where(learns).count()
    tokens, kinds, everywhere = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n_all"), F.lit(0))
    ).first()
    # What the discounts leave to spelled words: everything without training words.
    spare = DISCOUNT * kinds / tokens if tokens else 1.0
    own = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.lit(float(max(tokens, 1)))
    log_spelled = F.col("spelled") + math.log(spare)
    log_word = F.when(own > 0, F.log(own) + F.log1p(F.exp(log_spelled) / own)).otherwise(log_spelled)
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    base_of = lambda n: F.log10((n + 0.5) / F.lit(tokens + 0.5 * (kinds + 1)))
    stops = (ends + 0.5) / (tokens + 1)
    valued = words.select(
        "word",
        "n_all",
        (F.col("n") > 0).cast("long").alias("known"),
        base_of(F.col("n")).alias("base"),
        # In logarithms throughout, as a long word's probability is below any double.
        (log_word / math.log(10) + math.log10(1 - stops)).alias("model"),
    )
    common = valued.where(F.col("n_all") * COMMON_SHARE > everywhere).select("word", "known", "base", "model").toPandas()
    spelled = common["word"].map(bytes).tolist()
    ends_at = np.cumsum([0, *map(len, spelled)])
    keys = hash_spans(np.frombuffer(b"".join(spelled), np.uint8), ends_at[:-1], ends_at[1:])
    order = np.argsort(keys)
    values = common[["known", "base", "model"]].to_numpy(np.float64)[order]
    end = (float(ends > 0), math.log10((ends + 0.5) / (tokens + 0.5 * (kinds + 1))), math.log10(stops))
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], values, end))

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row for each word that isn't common; the first row of a document
        carries what its common words add up to. A document without such words
        has one row whose word is its row number after a space, which no word
        equals."""
        known, values, end = shared.value
        out = []
        for texts in text_slices(batch["text"]):
            texts = texts._replace(data=LOWER[texts.data])
            words = split_words(texts, NOT_SPACE)
            hashes = hash_spans(texts.data, words.starts, words.ends)
            at = np.searchsorted(known, hashes)
            found = known[np.minimum(at, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
            n = len(texts.offsets) - 1
            rows = slice(texts.first_row, texts.first_row + n)
            row_id, doc_id = np.asarray(batch["row_id"])[rows], batch["doc_id"][rows.start : rows.stop]
            value = np.vstack([values, np.zeros(3)])[np.where(found, at, len(values))]
            sums = [np.diff(np.r_[0.0, np.cumsum(value[:, k])][words.first]) + end[k] for k in range(3)]
            rare = np.flatnonzero(~found)
            text = np.searchsorted(words.first, rare, "right") - 1
            without = np.flatnonzero(per_text(~found, words.first) == 0)
            sizes = (words.ends - words.starts)[rare]
            inside = np.repeat(words.starts[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            word = pa.Array.from_buffers(
                pa.large_binary(), len(rare), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)]), pa.py_buffer(texts.data[inside])]
            ).cast(pa.binary())
            word = pa.concat_arrays([word, pa.array([b" %d" % i for i in row_id[without].tolist()], pa.binary())])
            text = np.concatenate([text, without])
            lead = np.r_[True, text[1:] != text[:-1]] if len(text) else np.zeros(0, bool)
            carry = lambda x: pa.array(x[text], mask=~lead)
            out.append(
                pa.record_batch(
                    {
                        "row_id": row_id[text],
                        "word": word,
                        "doc_id": doc_id.take(pa.array(text, mask=~lead)),
                        "n_tokens": carry(np.diff(words.first) + 1),
                        "known0": carry(sums[0].round().astype(np.int64)),
                        "base0": carry(sums[1]),
                        "model0": carry(sums[2]),
                    }
                )
            )
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    schema = "row_id bigint, word binary, doc_id bigint, n_tokens bigint, known0 bigint, base0 double, model0 double"
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id")).mapInArrow(map_batches(scored), schema)
    joined = rows.join(valued.drop("n_all").hint("shuffle_hash"), "word", "left")
    total = lambda first, each: F.sum(F.coalesce(first, F.lit(0)) + F.coalesce(each, F.lit(0)))
    return joined.groupBy("row_id").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        total(F.col("known0"), F.col("known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        total(F.col("base0"), F.col("base")).alias("base_score"),
        total(F.col("model0"), F.col("model")).alias("score"),
    ).drop("row_id")


def lm_scores(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The likelihood of every document; training texts are those outside the
    held-out fifth. The vocabulary is read from ``model_file``, by default in the folder
    that TOKENIZER_DIR names."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    held_out = tables.in_fold("doc_id", 5, 1)
    scores = score_texts(tables.documents(spark, tables_dir), ~held_out, pieces)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
