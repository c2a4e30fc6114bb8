"""Writing texts as compact files of token ids, and reading them back.

The files hold the ids of all documents in the order of their keys, each document
ended by one id. They are Parquet files whose rows are blocks of about a million
ids, compressed by range coding (``range_coder``) under one table of frequencies
that all blocks share. A block has all it takes to be read alone: its documents,
checkpoints to start decoding from, and a checksum. So any number of tasks can
write or read, and a lost task repeats its own blocks only.

A tokenizer cuts a text at certain places whatever stands around them, such as a
single space between two words. Batches are cut there, and every distinct part
is tokenized once, which gives the same ids as whole texts do.

Defined cases: a null or empty text has its end id only; documents with the same
key follow each other.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.range_coder import Frequencies, decode, encode, frequencies
from popweave.llm.words import Texts, distinct_strings, gather_runs, map_batches, sub_slices, text_slices
from popweave.session import fresh_work_dir, store_rows

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
DISTINCT_BYTES = 32 << 20
# Each worker remembers the ids of this many short strings of up to so many letters.
KNOWN_STRINGS = 1 << 18
KNOWN_LENGTH = 32
BLOCKS = "blocks"
FREQUENCIES = "frequencies"
# One partition of the files holds about this many bytes of ids.
PARTITION_BYTES = 32 << 20
BLOCK_SCHEMA = (
    "part int, block int, start bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "words binary, states binary, marks array<bigint>, checksum bigint"
)

# Kinds of bytes: letters, other visible ASCII, space, line end, the first byte of
# the letters from À to ÿ, and the two signs among these letters.
_LETTER, _INK, _SPACE, _LINE_END, _LATIN, _SIGN = range(1, 7)
_KINDS = bytearray(256)
for _b in range(33, 127):
    _KINDS[_b] = _LETTER if chr(_b).isalpha() else _INK
_KINDS[32], _KINDS[10], _KINDS[0xC3], _KINDS[0x97], _KINDS[0xB7] = _SPACE, _LINE_END, _LATIN, _SIGN, _SIGN


def safe_cuts(texts: Texts, whole: np.ndarray) -> np.ndarray:
    """Offsets of parts that a byte-level tokenizer with the usual word pattern
    cuts apart in any case: before a single space or line end between visible
    characters, after such a line end, and where a word's letters end. The texts
    marked as ``whole`` are not cut."""
    kind = np.frombuffer(bytes(2) + texts.data.tobytes().translate(_KINDS) + bytes(1), np.uint8)
    # Whether each byte ends a letter, ends a visible character, starts one.
    latin = np.zeros(len(kind), bool)
    latin[1:] = kind[:-1] == _LATIN
    letter = (kind == _LETTER) | (latin & (kind != _SIGN))
    ends, starts = letter | latin | (kind == _INK), (kind == _LETTER) | (kind == _INK) | (kind == _LATIN)
    gap = (kind == _SPACE) | (kind == _LINE_END)
    cut = gap[2:-1] & ends[1:-2] & starts[3:]
    cut |= letter[1:-2] & (kind[2:-1] == _INK)
    cut |= (kind[1:-2] == _LINE_END) & ends[:-3] & starts[2:-1]
    for i in np.flatnonzero(whole):
        cut[texts.offsets[i] : texts.offsets[i + 1]] = False
    cut[texts.offsets[texts.offsets < len(cut)]] = True
    return np.r_[np.flatnonzero(cut), len(cut)] if len(cut) else np.zeros(1, np.int64)


@cache
def load_tokenizers(definition: str):
    """A tokenizer, the same without its word pattern for strings that are one
    word, and a place for the ids of strings seen. Loaded once in each worker."""
    from tokenizers import Tokenizer, pre_tokenizers

    whole, one_word = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    one_word.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for tokenizer in (whole, one_word):
        tokenizer.post_processor = None  # it only places offsets and special tokens
    return whole, one_word, {}


def _encode_strings(strings: list[str], tokenizer, one_word, known: dict[str, bytes]) -> list[bytes]:
    """The ids of each string, as 32-bit numbers. A run of letters after at most
    one space is one word, so the word pattern need not be tried on it. Strings in
    ``known`` are not encoded again."""
    if len(known) > KNOWN_STRINGS:
        known.clear()
    found = {s: known.get(s) for s in strings}
    new = [s for s, ids in found.items() if ids is None]
    words = [(s[1:] if s[0] == " " else s).isalpha() for s in new]
    for kind, own in ((True, one_word), (False, tokenizer)):
        own_strings = [s for s, w in zip(new, words) if w == kind]
        for s, encoded in zip(own_strings, own.encode_batch_fast(own_strings, add_special_tokens=False)):
            found[s] = array("I", encoded.ids).tobytes()
    known.update((s, found[s]) for s in new if len(s) <= KNOWN_LENGTH)
    return [found[s] for s in strings]


def encode_texts(column: pa.Array, tokenizer, one_word, known: dict[str, bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The token ids of the texts, in slices: all ids, and each text's offsets."""
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    for texts in text_slices(column, DISTINCT_BYTES):
        # Distinct parts are found over many texts; all else is done a few texts
        # at a time, to keep the temporary arrays small.
        own = column.slice(texts.first_row, len(texts.offsets) - 1)
        whole = np.zeros(len(own), bool)
        for token in special:
            whole |= np.asarray(pc.fill_null(pc.match_substring(own, token), False))
        few = list(sub_slices(texts._replace(first_row=0)))
        cuts = [safe_cuts(t, whole[t.first_row : t.first_row + len(t.offsets) - 1]) for t in few]
        parts = np.r_[np.concatenate([c[:-1] + texts.offsets[t.first_row] for t, c in zip(few, cuts)]), len(texts.data)]
        code, distinct = distinct_strings(texts.data, parts)
        ids, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(distinct), 1 << 14):
            strings = distinct.slice(at, 1 << 14).cast(pa.large_string()).to_pylist()
            found = _encode_strings(strings, tokenizer, one_word, known)
            sizes += [len(f) // 4 for f in found]
            ids.append(np.frombuffer(b"".join(found), np.uint32))
        ids, borders = np.concatenate(ids), np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        before = 0
        for t, c in zip(few, cuts):
            flat, begins = gather_runs(ids, borders, code[before : before + len(c) - 1])
            before += len(c) - 1
            yield flat, begins[np.searchsorted(c, t.offsets)]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int | None = END_ID, kind: str = "uint16") -> DataFrame:
    """``doc_id`` and ``ids`` of every document, as little-endian numbers. Two
    bytes do for vocabularies of up to 65,536 ids; ``kind`` "uint32" takes any."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([] if end_id is None else [end_id], kind).tobytes()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        tokenizer, one_word, known = load_tokenizers(shared.value)
        if max(tokenizer.get_vocab().values(), default=0) > np.iinfo(kind).max:
            raise ValueError(f"the vocabulary needs more than {kind}")
        for batch in batches:
            row = 0
            for ids, offsets in encode_texts(batch["text"], tokenizer, one_word, known):
                ids = ids.astype(kind)
                own = [ids[a:b].tobytes() + end for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, len(own)), "ids": pa.array(own, pa.binary())})
                row += len(own)

    return docs.select("doc_id", "text").mapInArrow(tokenized, "doc_id bigint, ids binary")


def write_token_files(tokens: DataFrame, folder: str, kind: str = "uint16") -> None:
    """Write ``doc_id, ids``, with ids of the given kind, as token files in the
    new folder ``folder``."""
    spark = tokens.sparkSession
    size_of = np.dtype(kind).itemsize

    def count_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
        return pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    counted = tokens.select("ids").mapInArrow(map_batches(count_ids), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counted.coalesce(1).write.parquet(f"{folder}/{FREQUENCIES}")
    shared = spark.sparkContext.broadcast(_read_frequencies(spark, folder))
    size = tokens.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()[0]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, n_held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), kind).astype(np.uint32)
            words, states, marks = encode(ids, shared.value)
            row = {
                "part": part,
                "block": number,
                "start": start,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "sizes": [len(h) // size_of for h in held],
                "words": words.tobytes(),
                "states": states.tobytes(),
                "marks": marks.tolist(),
                "checksum": zlib.crc32(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
            + [("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()), ("marks", pa.list_(pa.int64())), ("checksum", pa.int64())]
        )
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                held.append(ids)
                n_held += len(ids) // size_of
                if n_held >= BLOCK_IDS:
                    yield block()
                    number, start = number + 1, start + n_held
                    doc_ids, held, n_held = [], [], 0
        if held:
            yield block()

    parts = max(1, -(-size // PARTITION_BYTES))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(packed, BLOCK_SCHEMA).write.parquet(f"{folder}/{BLOCKS}")


def _read_frequencies(spark: SparkSession, folder: str) -> Frequencies:
    rows = spark.read.schema("id bigint, n bigint").parquet(f"{folder}/{FREQUENCIES}").collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return frequencies(counts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: ``start`` counts
    the ids of all documents before it, ``ids`` are little-endian 32-bit numbers.
    Fails on a block whose checksum is
    wrong."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/{BLOCKS}")
    sizes = dict(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    base, total = {}, 0
    for part in sorted(sizes):
        base[part], total = total, total + sizes[part]
    shared = spark.sparkContext.broadcast((_read_frequencies(spark, folder), base))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, base = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                states = np.frombuffer(row["states"], np.uint64).reshape(len(row["marks"]), -1)
                ids = decode(np.frombuffer(row["words"], np.uint32), states, row["marks"], row["n_ids"], table).astype(np.uint32)
                if zlib.crc32(ids) != row["checksum"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']}")
                ends = np.cumsum(row["sizes"])
                start = ends - row["sizes"]
                own = [ids[a:b].tobytes() for a, b in zip(start, ends)]
                yield pa.record_batch(
                    {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": start + (base[row["part"]] + row["start"]), "ids": pa.array(own, pa.binary())}
                )

    return blocks.mapInArrow(unpacked, "doc_id bigint, start bigint, ids binary")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and describe what the files hold: each
    document's place, size and checksum. The tokenizer is read from
    ``tokenizer_file``, by default in the folder that TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = fresh_work_dir(spark, "token-files")
    write_token_files(store_rows(tokenize(tables.documents(spark, tables_dir), tokenizer_file), "tokens"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
