"""Range asymmetric numeral system over blocks of token ids.

One frequency table serves all blocks, so a block can be decoded with the table
and its own bytes alone.  ``LANES`` coders run side by side over a block: lane i
codes the ids i, i + LANES, ..., so each step is a few vector operations.  After
every ``STEPS`` steps the encoder notes the lanes' states and its place in the
block, and decoding can start from any of these checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Frequencies add up to 2^PRECISION; states stay in [2^31, 2^63).
PRECISION = 20
LANES, STEPS = 1024, 128
_LOW = np.uint64(1 << 31)
_SHIFT, _WORD = np.uint64(PRECISION), np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies of all ids; each is at least 1, so every id can be coded."""

    freq: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> Table:
        """Counts scaled to add up to 2^PRECISION exactly."""
        total = 1 << PRECISION
        spare = total - len(counts)
        scaled = 1 + np.floor(counts * (spare / max(1, counts.sum()))).astype(np.int64)
        # the most frequent id takes what rounding leaves
        scaled[np.argmax(counts)] += total - scaled.sum()
        return Table(scaled.astype(np.uint64))

    @cached_property
    def begin(self) -> np.ndarray:
        return np.cumsum(self.freq) - self.freq

    @cached_property
    def id_at(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))


@dataclass(frozen=True)
class Block:
    """``n`` coded ids: 32-bit words, and per checkpoint its place among them and the states."""

    n: int
    words: np.ndarray
    places: np.ndarray
    states: np.ndarray


def encode(ids: np.ndarray, table: Table) -> Block:
    n_steps = -(-len(ids) // LANES)
    padded = np.zeros(n_steps * LANES, np.int64)
    padded[:len(ids)] = ids
    freq = table.freq[padded].reshape(n_steps, LANES)
    begin = table.begin[padded].reshape(n_steps, LANES)
    full = freq << np.uint64(63 - PRECISION)
    state = np.full(LANES, _LOW)
    words: list[np.ndarray] = []
    places, states, written = [], [], 0
    # the decoder undoes the steps, so the last ids are coded first
    for step in range(n_steps - 1, -1, -1):
        f = freq[step]
        over = state >= full[step]
        out = state[over]
        if len(out):
            words.append(out.astype(np.uint32))
            written += len(out)
            state[over] = out >> _WORD
        whole = state // f
        state = (whole << _SHIFT) + (state - whole * f) + begin[step]
        if step % STEPS == 0:
            places.append(written)
            states.append(state.copy())
    flat = np.concatenate([np.empty(0, np.uint32), *words])
    return Block(len(ids), flat, np.array(places[::-1], np.int64),
                 np.array(states[::-1], np.uint64).reshape(-1, LANES))


def decode(block: Block, table: Table, checkpoint: int = 0, count: int | None = None) -> np.ndarray:
    """The ids from a checkpoint on, over ``count`` checkpoints or to the end."""
    first = checkpoint * STEPS
    n_steps = -(-block.n // LANES)
    last = n_steps if count is None else min(n_steps, first + count * STEPS)
    out = np.empty((max(0, last - first), LANES), np.uint32)
    if not len(out):
        return out.ravel()
    state, place = block.states[checkpoint].copy(), int(block.places[checkpoint])
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(len(out)):
        slot = state & mask
        ids = table.id_at[slot]
        out[step] = ids
        state = table.freq[ids] * (state >> _SHIFT) + slot - table.begin[ids]
        under = state < _LOW
        n = int(np.count_nonzero(under))
        if n:
            state[under] = (state[under] << _WORD) | block.words[place - n:place]
            place -= n
    return out.ravel()[:block.n - first * LANES]
