"""An asymmetric numeral system over fixed symbol frequencies, in numpy.

A block of symbols is dealt over ``LANES`` coders that take turns, so each numpy
step codes one symbol in every lane. Now and then the lanes' states are noted as
a checkpoint; decoding can start at any of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 2048
SCALE_BITS = 20
STEPS_PER_CHECKPOINT = 128
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Frequencies(NamedTuple):
    """Shares of 2 ** SCALE_BITS: how much each symbol has, where its part
    begins, and the symbol of every slot."""

    share: np.ndarray
    begin: np.ndarray
    symbol: np.ndarray


def frequencies(counts: np.ndarray) -> Frequencies:
    """Shares in proportion to the counts; every symbol that occurs gets one."""
    total, occurs = 1 << SCALE_BITS, counts > 0
    if occurs.sum() > total:
        raise ValueError(f"more than {total} different symbols")
    share = np.where(occurs, np.maximum(np.floor(counts * (total / max(counts.sum(), 1))), 1), 0).astype(np.int64)
    while (over := int(share.sum()) - total) > 0:  # paid for by the largest shares
        largest = np.argsort(-share, kind="stable")[: min(over, int((share > 1).sum()))]
        share[largest] -= np.maximum(1, np.minimum(share[largest] - 1, over // len(largest)))
    share[int(share.argmax())] += total - int(share.sum())
    begin = np.cumsum(share) - share
    return Frequencies(share.astype(np.uint64), begin.astype(np.uint64), np.repeat(np.arange(len(share)), share))


def encode(symbols: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 32-bit words of a block, the lanes' states at each checkpoint, and
    the number of words before it."""
    steps = -(-len(symbols) // LANES)
    padded = np.full(steps * LANES, symbols[-1] if len(symbols) else 0)
    padded[: len(symbols)] = symbols
    share, begin = table.share[padded].reshape(-1, LANES), table.begin[padded].reshape(-1, LANES)
    state = np.full(LANES, _LOWEST)
    words, states, marks = [], [], []
    for step in range(steps - 1, -1, -1):
        own = share[step]
        full = state >= own << np.uint64(63 - SCALE_BITS)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        whole = state // own
        state = (whole << np.uint64(SCALE_BITS)) + (state - whole * own) + begin[step]
        if step % STEPS_PER_CHECKPOINT == 0:
            states.append(state)
            marks.append(len(words))
    sizes = np.array([len(w) for w in reversed(words)], np.int64)
    before = np.r_[0, np.cumsum(sizes)]
    out = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return out, np.array(states[::-1], np.uint64).reshape(-1, LANES), before[[len(words) - m for m in reversed(marks)]]


def decode(words: np.ndarray, states: np.ndarray, marks: np.ndarray, n: int, table: Frequencies, checkpoint: int = 0) -> np.ndarray:
    """The symbols of a block of n, from a checkpoint on."""
    first = checkpoint * STEPS_PER_CHECKPOINT
    steps = -(-n // LANES)
    out = np.zeros((max(steps - first, 0), LANES), np.int64)
    if steps <= first:
        return out.ravel()
    state, at = states[checkpoint], int(marks[checkpoint])
    low = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(len(out)):
        slot = state & low
        symbol = table.symbol[slot]
        out[step] = symbol
        state = table.share[symbol] * (state >> np.uint64(SCALE_BITS)) + slot - table.begin[symbol]
        short = np.flatnonzero(state < _LOWEST)
        state[short] = (state[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
    return out.ravel()[: n - first * LANES]
