"""Splitting many texts into words at once, and hashing the words.

Texts arrive as Arrow string arrays. Their UTF-8 bytes lie in one buffer, so
word borders, hashes and counts come from a few numpy passes over that buffer
instead of one Python call per text or word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which keeps the
# temporary arrays small. A longer text is a slice of its own.
SLICE_BYTES = 2 << 20
HASH_BLOCK = 1 << 18

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
SPACE_BYTES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
# Words between white space, and words of letters and digits (every non-ASCII
# character counts as a letter).
NOT_SPACE = ~SPACE_BYTES
LETTER_OR_DIGIT = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))

_random = np.random.default_rng(20250101)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(HASH_BLOCK, _BASE, np.uint64)])
_INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(HASH_BLOCK, pow(_BASE, -1, 2**64), np.uint64)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """The bytes of a slice of texts; text i is ``data[offsets[i]:offsets[i + 1]]``
    and comes from row ``first_row + i`` of the batch."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int


class Words(NamedTuple):
    """Word w is ``data[starts[w]:ends[w]]``; the words of text i are
    ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    yield from sub_slices(Texts(data, offsets, 0), limit)


def sub_slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Some texts in slices of about ``limit`` bytes."""
    data, offsets, first_row = texts
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], first_row + row)
        row = end


def split_words(texts: Texts, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Runs of the bytes that ``in_word`` marks; no word spans two texts."""
    flags = np.zeros(len(texts.data) + 1, bool)
    np.take(in_word, texts.data, out=flags[:-1])
    change = np.empty(len(flags), bool)
    change[0] = flags[0]
    np.not_equal(flags[1:], flags[:-1], out=change[1:])
    starts = np.flatnonzero(change & flags)
    ends = np.flatnonzero(change & ~flags)
    inner = texts.offsets[1:-1]
    cut = np.unique(inner[(inner > 0) & flags[inner] & flags[inner - 1]]) if len(inner) else inner
    if len(cut):
        starts = np.sort(np.concatenate([starts, cut]))
        ends = np.sort(np.concatenate([ends, cut]))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. Spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, begin + HASH_BLOCK, "right")))
        if ends[i] - begin > HASH_BLOCK:
            out[i] = _hash_long(data[begin : ends[i]])
        else:
            part = data[begin : ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)], out=sums[1:])
            s, e = starts[i:j] - begin, ends[i:j] - begin
            out[i:j] = (sums[e] - sums[s]) * _INVERSES[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def _hash_long(data: np.ndarray) -> np.uint64:
    """The same sum for one span longer than a block, block by block."""
    total, scale = 0, 1
    for at in range(0, len(data), HASH_BLOCK):
        part = data[at : at + HASH_BLOCK]
        total += scale * int((_BYTE_CODES[part] * _POWERS[: len(part)]).sum())
        scale = scale * pow(_BASE, HASH_BLOCK, 2**64) % 2**64
    return np.uint64(total % 2**64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : k + n])
    return out


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the words (or bytes) of each text are flagged."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def text_of_word(words: Words) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def gather_runs(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[offsets[p]:offsets[p + 1]]`` for each pick p, one after
    the other, and the offsets of the result."""
    sizes = offsets[picks + 1] - offsets[picks]
    ends = np.cumsum(sizes)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[picks] - ends + sizes, sizes)
    return values[index], np.r_[0, ends]


def distinct_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For adjoining spans of bytes: the code of each span, and the distinct
    spans in code order."""
    spans = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    )
    coded = spans.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def hand_back_memory() -> None:
    """Return freed memory to the system. Workers live on between stages, and both
    Arrow and the C library would otherwise keep what a large batch took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def small_batches(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts that hold about ``limit`` bytes, or list items, of one
    column. A longer value is a part of its own."""
    values = batch[column]
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(np.asarray(pc.fill_null(lengths, 0)), dtype=np.int64)
    row, done = 0, 0
    while row < len(ends):
        end = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(row, end - row)
        row, done = end, int(ends[end - 1])


def map_batches(work, by: str | None = None):
    """A ``mapInArrow`` function: ``work`` turns each record batch into another,
    and its memory is handed back after each. With ``by``, batches are first cut
    small by the size of that column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in small_batches(batch, by) if by else (batch,):
                    yield work(part)
                hand_back_memory()

    return run
