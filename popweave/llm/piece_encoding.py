"""Encoding texts as SentencePiece ids, and decoding them exactly.

A text is cut into words, each with the spaces before it. Every distinct word of
a batch is encoded once, in the most probable way (``pieces``).

Defined cases: a null or empty text has no pieces and decodes to an empty text;
characters that no piece has are encoded as bytes, so every text comes back as it
was.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from popweave.llm import tables
from popweave.llm.pieces import Pieces, best_pieces, load_pieces
from popweave.llm.words import distinct_strings, gather_runs, map_batches, text_slices

PIECE_MODEL = "piece_bpe_32k.model"
_SLICE = 2 << 20


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encode_column(column: pa.Array, pieces: Pieces) -> pa.Array:
    """The piece ids of each text. A text starts with a space, like any word."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for texts in text_slices(column, _SLICE):
        filled = texts.offsets[1:] > texts.offsets[:-1]
        data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
        texts = texts._replace(data=data, offsets=texts.offsets + np.r_[0, np.cumsum(filled)])
        space = texts.data == 32
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[texts.offsets[texts.offsets < len(starts)]] = True
        words = np.r_[np.flatnonzero(starts), len(starts)] if len(starts) else np.zeros(1, np.int64)
        code, distinct = distinct_strings(texts.data, words)
        borders = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1] if len(distinct) else np.zeros(1, np.int64)
        data = np.frombuffer(distinct.buffers()[2], np.uint8) if len(distinct) else np.zeros(0, np.uint8)
        flat, begins = gather_runs(*best_pieces(data, borders, pieces), code)
        ids.append(flat)
        sizes.append(np.diff(begins[np.searchsorted(words, texts.offsets)]))
    offsets = np.r_[0, np.cumsum(np.concatenate(sizes))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def decode_column(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text that each list of piece ids stands for."""
    ids = ids.cast(pa.large_list(pa.int32()))
    flat = np.asarray(ids.flatten())
    borders = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)))]
    sizes = np.array([len(s) for s in pieces.spelled])
    data, begins = gather_runs(np.frombuffer(b"".join(pieces.spelled), np.uint8), np.r_[0, np.cumsum(sizes)], flat)
    offsets = pa.py_buffer(np.ascontiguousarray(begins[borders], np.int64))
    texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, offsets, pa.py_buffer(data)])
    return pc.utf8_slice_codeunits(texts, 1).cast(pa.string())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``pieces``, the ids of their text, in place of
    ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    kept = [c for c in docs.columns if c not in ("text", "pieces")]

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(kept).append_column("pieces", encode_column(batch["text"], shared.value))

    schema = docs.select(*kept).schema.add("pieces", ArrayType(IntegerType()))
    return docs.select(*kept, "text").mapInArrow(map_batches(encoded, by="text"), schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``text`` in place of ``pieces``."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    kept = [c for c in encoded.columns if c not in ("text", "pieces")]

    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(kept).append_column("text", decode_column(batch["pieces"], shared.value))

    schema = encoded.select(*kept).schema.add("text", StringType())
    return encoded.select(*kept, "pieces").mapInArrow(map_batches(decoded, by="pieces"), schema)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, pieces, n_pieces``
    and whether the decoded text has the SHA-256 of the original."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    encoded = encode_documents(docs, default_model()).withColumn("ids", F.col("pieces"))
    decoded = decode_documents(encoded, default_model())
    return decoded.select(
        "doc_id", F.col("ids").alias("pieces"), F.size("ids").cast("long").alias("n_pieces"), (F.sha2("text", 256) == F.col("digest")).alias("exact")
    )
