"""Word and shingle hashing over Arrow text columns, in numpy, without a Python loop per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit, so two different words or shingles are taken for
equal about once in 10^19 comparisons.
"""

from __future__ import annotations

import sys
import types

import numpy as np
import pyarrow as pa

from eventmart.functions.shipping import ship_by_value

CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def worker_state(name: str) -> dict:
    """A dictionary that lives as long as this Python worker, for tables and caches that tasks share."""
    holder = sys.modules.setdefault("_eventmart_worker_state", types.ModuleType("_eventmart_worker_state"))
    return holder.__dict__.setdefault(name, {})


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    state = worker_state("powers")
    if len(state.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        state["up"] = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 2**64)
        state["down"] = np.cumprod(steps)
    return state["up"], state["down"]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES):
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``size`` bytes. Null texts are empty."""
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    arr = arr.cast(pa.large_string()).fill_null("")
    if not len(arr):
        return
    offsets = np.frombuffer(arr.buffers()[1], np.int64)[arr.offset: arr.offset + len(arr) + 1]
    data = np.frombuffer(arr.buffers()[2], np.uint8) if arr.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(arr):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        own = offsets[row: end + 1]
        yield row, data[own[0]: own[-1]], own - own[0]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more entry closes the last)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    before[0] = after[-1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive entries of ``words``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out += words[j: j + n] * _STEPS[j]
    return mix(out)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    found = np.sort(window_hashes(words, min(size, len(words))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def shingle_sets(column: pa.Array, size: int):
    """Yield the set of word runs of each text of ``column``, in order. Letters A-Z count as a-z."""
    for _, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends, fold_case=True)
        for lo, hi in zip(first[:-1], first[1:]):
            yield shingle_set(words[lo:hi], size)


def whole_groups(batches, key: str):
    """Yield (table, bounds) where every group of equal ``key`` lies whole between two bounds.

    The rows must arrive sorted by ``key``. At most one batch and one group are held.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        keys = table[key].to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        if bounds[-1]:
            yield table.slice(0, bounds[-1]), bounds
        rest = table.slice(bounds[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


ship_by_value(__name__)
