"""All ways to cut words into the pieces of a SentencePiece vocabulary.

Words of equal length advance together: one numpy step handles the same position
of all of them. A very long word, as in scripts without spaces, goes alone, and only
the pieces that it has are looked at. The hash of every substring is looked up among the sorted hashes
of the pieces of that length. ``best_pieces`` keeps the best way to each position
(Viterbi, with back pointers), ``total_likelihood`` the sum over all ways.

A byte that no piece covers stands for itself, at a cost that no piece has.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from popweave.llm.words import _BYTE_CODES, _INVERSES, _POWERS, HASH_BLOCK

# Words are worked on in groups of about this many bytes.
GROUP_BYTES = 1 << 19
# Longer words are first cut where no piece can reach across.
LONG = 48
# Parts longer than this are worked on one by one.
VERY_LONG = 1024
# Bytes of a long word that are looked up at once; with the longest piece before and
# after them, they have to fit into a block of hashes.
LOOKED_UP = HASH_BLOCK // 2


class Pieces(NamedTuple):
    """A vocabulary: by piece length the sorted hashes and their ids; the log
    probability of each id; the ids of the 256 single bytes; how each id reads."""

    keys: dict[int, tuple[np.ndarray, np.ndarray]]
    scores: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]


def _substring_sums(rows: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    np.cumsum(_BYTE_CODES[rows] * _POWERS[: rows.shape[1]], axis=1, out=sums[:, 1:])
    return sums


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a model file, with a space for the mark of a word start.

    Scores of a unigram model are log probabilities. A merge-based model numbers
    its pieces by the order of the merges instead; that order follows frequency,
    so by Zipf's law the k-th piece gets a probability proportional to 1 / k."""
    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    spelled, byte_ids, plain = [b""] * n, np.zeros(256, np.int64), []
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            spelled[i], byte_ids[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i)):
            spelled[i] = model.id_to_piece(i).replace("▁", " ").encode()
            plain.append(i)
    scores = np.array([model.get_score(i) for i in range(n)])
    if scores[plain].min() < -1000:  # an order of merges, not log probabilities
        scores[plain] = -np.log(np.minimum(-scores[plain], n) + 2)
    scores[plain] -= np.log(np.exp(scores[plain]).sum())
    scores[byte_ids] = scores[plain].min() - 10
    keys = {}
    for size in sorted({len(spelled[i]) for i in plain}):
        ids = np.array([i for i in plain if len(spelled[i]) == size])
        hashes = _substring_sums(np.frombuffer(b"".join(spelled[i] for i in ids), np.uint8).reshape(-1, size))[:, size]
        order = np.argsort(hashes)
        keys[size] = (hashes[order], ids[order])
    return Pieces(keys, scores, byte_ids, spelled)


def _look_up(pieces: Pieces, size: int, hashes: np.ndarray) -> np.ndarray:
    """The id of each substring of ``size`` bytes, -1 where it is no piece."""
    known, ids = pieces.keys[size]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, ids[at], -1)


def cut_long(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Cut words longer than ``LONG`` bytes wherever no piece reaches across,
    which changes no result. Returns the new offsets, and where each word begins
    among the parts."""
    cuts = []
    for w in np.flatnonzero(np.diff(offsets) > LONG):
        for begin in range(offsets[w], offsets[w + 1], LOOKED_UP):
            # Blocks overlap by the longest piece, so that its cover is complete.
            start = max(offsets[w], begin - max(pieces.keys))
            end = min(offsets[w + 1], begin + LOOKED_UP + max(pieces.keys))
            part = data[start:end]
            sums = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)])]
            covered = np.zeros(len(part) + 1, np.int64)
            for size in pieces.keys:
                if 1 < size <= len(part):
                    hashes = (sums[size:] - sums[:-size]) * _INVERSES[: len(part) - size + 1]
                    hit = np.flatnonzero(_look_up(pieces, size, hashes) >= 0)
                    covered[hit + 1] += 1
                    covered[hit + size] -= 1
            free = start + np.flatnonzero(np.cumsum(covered) == 0)
            cuts.append(free[(free >= max(begin, offsets[w] + 1)) & (free < min(begin + LOOKED_UP, offsets[w + 1]))])
    parts = np.union1d(offsets, np.concatenate(cuts)) if cuts else offsets
    return parts, np.searchsorted(parts, offsets)


def equal_lengths(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of one length: their numbers, and their bytes as rows."""
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(sizes[order]) > 0, True]) if len(order) else []
    for a, b in zip(edges, edges[1:]):
        size = int(sizes[order[a]])
        step = max(1, GROUP_BYTES // max(size, 1))
        for k in range(a, b, step) if size else ():
            group = order[k : min(k + step, b)]
            yield group, data[offsets[group][:, None] + np.arange(size)]


def _steps(rows: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """For each end position: the sizes of the last piece, and its ids."""
    length = rows.shape[1]
    sums = _substring_sums(rows)
    for end in range(1, length + 1):
        sizes, ids = [1], [pieces.byte_ids[rows[:, end - 1]]]
        for size in pieces.keys:
            if size > end:
                break
            sizes.append(size)
            ids.append(_look_up(pieces, size, (sums[:, end] - sums[:, end - size]) * _INVERSES[end - size]))
        yield end, sizes, np.stack(ids)


def _pieces_ending(word: np.ndarray, pieces: Pieces) -> Iterator[tuple[list[int], list[float], list[int]]]:
    """For each end position in one long word: sizes, scores and ids of the pieces that
    end there."""
    for begin in range(0, len(word), LOOKED_UP):
        start = max(0, begin - max(pieces.keys))
        part, before = word[start : begin + LOOKED_UP], begin - start
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)])]
        places = np.arange(before + 1, len(part) + 1)
        ends, sizes, ids = [places], [np.ones(len(places), np.int64)], [pieces.byte_ids[part[before:]]]
        for size in pieces.keys:
            if size <= len(part):
                found = _look_up(pieces, size, (sums[size:] - sums[:-size]) * _INVERSES[: len(part) - size + 1])
                hit = np.flatnonzero((found >= 0) & (np.arange(len(found)) + size > before))
                ends.append(hit + size)
                sizes.append(np.full(len(hit), size))
                ids.append(found[hit])
        order = np.argsort(np.concatenate(ends), kind="stable")
        edges = np.searchsorted(np.concatenate(ends)[order], np.r_[places, len(part) + 1]).tolist()
        size, found = np.concatenate(sizes)[order].tolist(), np.concatenate(ids)[order]
        score, found = pieces.scores[found].tolist(), found.tolist()
        for a, b in zip(edges, edges[1:]):
            yield size[a:b], score[a:b], found[a:b]


def _best_of_long(word: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The most probable pieces of one long word."""
    best = deque([0.0], max(pieces.keys))
    last_id, last_size = np.zeros((2, len(word) + 1), np.int32)
    for end, (sizes, scores, ids) in enumerate(_pieces_ending(word, pieces), 1):
        ways = [best[-size] + score for size, score in zip(sizes, scores)]
        best.append(max(ways))
        choice = ways.index(best[-1])
        last_id[end], last_size[end] = ids[choice], sizes[choice]
    chain, at = [], len(word)
    while at:
        chain.append(last_id[at])
        at -= int(last_size[at])
    return np.array(chain[::-1], np.int32)


def _total_of_long(word: np.ndarray, pieces: Pieces) -> float:
    """The log probability of one long word, summed over all ways to cut it."""
    forward = deque([0.0], max(pieces.keys))
    for sizes, scores, _ in _pieces_ending(word, pieces):
        ways = [forward[-size] + score for size, score in zip(sizes, scores)]
        most = max(ways)
        forward.append(most + math.log(sum(math.exp(way - most) for way in ways)))
    return forward[-1]


def best_pieces(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The most probable pieces of each word, one word after the other, and the
    offsets of each word's pieces."""
    parts, words = cut_long(data, offsets, pieces)
    scores = np.append(pieces.scores, -np.inf)
    counts = np.zeros(len(parts) - 1, np.int64)
    found = []
    for group, rows in equal_lengths(data, parts):
        n, length = rows.shape
        if length > VERY_LONG:
            for number, word in zip(group, rows):
                found.append((np.array([number]), _best_of_long(word, pieces)))
                counts[number] = len(found[-1][1])
            continue
        best = np.full((length + 1, n), 0.0)
        last_id, last_size = np.zeros((2, length + 1, n), np.int32)
        for end, sizes, ids in _steps(rows, pieces):
            ways = scores[ids] + best[[end - s for s in sizes]]
            choice = ways.argmax(0)
            best[end] = ways[choice, np.arange(n)]
            last_id[end] = ids[choice, np.arange(n)]
            last_size[end] = np.array(sizes)[choice]
        chain = np.full((n, length), -1, np.int32)
        at, column = np.full(n, length), length
        while (live := np.flatnonzero(at > 0)).size:
            column -= 1
            chain[live, column] = last_id[at[live], live]
            at[live] -= last_size[at[live], live]
        counts[group] = (chain >= 0).sum(1)
        found.append((group, chain[chain >= 0]))
    begins = np.r_[0, np.cumsum(counts)]
    out = np.zeros(begins[-1], np.int32)
    for group, ids in found:
        ends = np.cumsum(counts[group])
        out[np.repeat(begins[group] - ends + counts[group], counts[group]) + np.arange(len(ids))] = ids
    return out, begins[words]


def total_likelihood(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The log probability of each word, summed over all ways to cut it."""
    parts, words = cut_long(data, offsets, pieces)
    scores = np.append(pieces.scores, -np.inf)
    totals = np.zeros(len(parts) - 1)
    for group, rows in equal_lengths(data, parts):
        if rows.shape[1] > VERY_LONG:
            totals[group] = [_total_of_long(word, pieces) for word in rows]
            continue
        forward = np.zeros((rows.shape[1] + 1, len(rows)))
        for end, sizes, ids in _steps(rows, pieces):
            ways = scores[ids] + forward[[end - s for s in sizes]]
            most = ways.max(0)
            forward[end] = most + np.log(np.exp(ways - most).sum(0))
        totals[group] = forward[-1]
    return np.diff(np.r_[0.0, np.cumsum(totals)][words])
