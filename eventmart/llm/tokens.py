"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A piece of text is encoded with a segment tree over its byte positions. Each leaf holds
the rank of the pair that starts there, so the root is the leftmost pair of smallest
rank; a merge changes three leaves. A piece of n bytes takes n log n steps, also when it
is one endless run of letters. Short pieces, nearly all of them, go through their trees
side by side in numpy. Pieces seen before come from a cache of bounded size.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.arrays import worker_state

CACHE_PIECES = 600_000
GROUP_CHARS = 1 << 21
SHORT = 64
ROWS = 1000
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of smallest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    half = 1 << (n - 1).bit_length()
    parts: list = [piece[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [_NONE] * (2 * half)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i:i + 2])) is not None:
            tree[half + i] = rank << 32 | i
    for i in range(half - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b

    def put(i: int, value: int) -> None:
        i += half
        while tree[i] != value:  # above an unchanged node nothing changes
            tree[i] = value
            if i == 1:
                break
            if tree[i ^ 1] < value:
                value = tree[i ^ 1]
            i >>= 1

    def pair(i: int) -> int:
        j = after[i]
        rank = ranks.get(parts[i] + parts[j]) if j < n else None
        return _NONE if rank is None else rank << 32 | i

    while tree[1] != _NONE:
        i = tree[1] & 0xFFFFFFFF
        j = after[i]
        parts[i] += parts[j]
        parts[j] = None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        put(j, _NONE)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    return [ranks[x] for x in parts if x is not None]


class Pairs:
    """For pairs of token ids, the id of the token that both make together."""

    def __init__(self, ranks: dict[bytes, int]):
        cuts = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        found = np.array([x for x in cuts if None not in x], np.int64).reshape(-1, 3)
        keys = found[:, 0] << 32 | found[:, 1]
        order = np.argsort(keys)
        self.keys, self.merged = np.append(keys[order], _NONE), np.append(found[order, 2], 0)

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree leaves for pairs at places ``at``: rank and place, or _NONE where no token results."""
        keys = left << 32 | right
        spot = np.searchsorted(self.keys, keys)
        return np.where(self.keys[spot] == keys, self.merged[spot] << 32 | at, _NONE)


def merge_short(pieces: list[bytes], ranks: dict[bytes, int], pairs: Pairs) -> list[bytes]:
    """Token ids, as int32 bytes, of pieces of at most SHORT bytes: every tree takes its next merge in the same step."""
    lengths = np.array([len(x) for x in pieces])
    half = 1 << int(lengths.max() - 1).bit_length()
    width, n = half + 1, len(pieces)
    of_byte = np.array([ranks[bytes([i])] for i in range(256)])
    ids = np.zeros((n, width), np.int64)
    inside = np.arange(width) < lengths[:, None]
    ids[inside] = of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    after, before = np.tile(np.arange(1, width + 1), (n, 1)), np.tile(np.arange(-1, half), (n, 1))
    tree = np.full((n, 2 * half), _NONE)
    if half > 1:
        first = pairs.leaves(ids[:, :half], ids[:, 1:], np.arange(half))
        tree[:, half:] = np.where(inside[:, 1:], first, _NONE)
    level = half // 2
    while level:
        tree[:, level: 2 * level] = np.minimum(tree[:, 2 * level: 4 * level: 2], tree[:, 2 * level + 1: 4 * level: 2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] != _NONE) if half > 1 else np.zeros(0, np.int64)
    while len(rows):
        top = tree[rows, 1]
        i = top & 0xFFFFFFFF
        j, p = after[rows, i], before[rows, i]
        k = after[rows, j]
        ids[rows, i], inside[rows, j], after[rows, i] = top >> 32, False, k
        before[rows, np.minimum(k, half)] = i
        follows = k < lengths[rows]
        tree[rows, half + j] = _NONE
        tree[rows, half + i] = np.where(follows, pairs.leaves(ids[rows, i], ids[rows, np.minimum(k, half)], i), _NONE)
        led = np.maximum(p, 0)
        tree[rows, half + led] = np.where(p >= 0, pairs.leaves(ids[rows, led], ids[rows, i], led), tree[rows, half + led])
        for spot in (j, i, led):
            node = half + spot >> 1
            while node[0]:  # all leaves lie equally deep
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node = node >> 1
        rows = rows[tree[rows, 1] != _NONE]
    tokens, ends = ids[inside].astype(np.int32).tobytes(), np.cumsum(inside.sum(axis=1) * 4).tolist()
    return [tokens[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts; no token of the split pattern may run on from a visible character into white space."""

    _edge = re.compile(r"\S ")

    def __init__(self, pattern: str, ranks: dict[bytes, int]):
        self.pattern, self.ranks, self.pairs = regex.compile(pattern), ranks, Pairs(ranks)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        new = [(x, x.encode()) for x in pieces if x not in self.pieces]
        short = [x for x in new if len(x[1]) <= SHORT and x[1] not in self.ranks]
        for piece, raw in new:
            if raw in self.ranks or len(raw) > SHORT:
                self.pieces[piece] = np.array(merge_piece(raw, self.ranks), np.int32).tobytes()
        short.sort(key=lambda x: len(x[1]))
        at = 0
        while at < len(short):  # trees of one size together
            most = 1 << (len(short[at][1]) - 1).bit_length()
            end = at + 1
            while end < len(short) and end - at < 1 << 15 and len(short[end][1]) <= most:
                end += 1
            for (piece, _), ids in zip(short[at:end], merge_short([x[1] for x in short[at:end]], self.ranks, self.pairs)):
                self.pieces[piece] = ids
            at = end

    def _stretches(self, text: str) -> Iterator[str]:
        """Cut a long text where a space follows a visible character, which no piece spans."""
        at = 0
        while edge := self._edge.search(text, at + GROUP_CHARS):
            yield text[at: edge.start() + 1]
            at = edge.start() + 1
        yield text[at:]

    def _encode_group(self, group: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        if len(self.pieces) > CACHE_PIECES:
            self.pieces.clear()
        split = [self.pattern.findall(stretch) for _, stretch in group]
        self._learn(set().union(*split))
        for (i, _), own in zip(group, split):
            out[i].append(b"".join(map(self.pieces.__getitem__, own)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as int32 bytes. About GROUP_CHARS characters are split at a time."""
        out: list[list[bytes]] = [[] for _ in texts]
        group, size = [], 0
        for i, text in enumerate(texts):
            for stretch in self._stretches(text):
                group.append((i, stretch))
                size += len(stretch)
                if size >= GROUP_CHARS:
                    self._encode_group(group, out)
                    group, size = [], 0
        self._encode_group(group, out)
        return [b"".join(x) for x in out]


def _encode(pattern: str, ranks: dict[bytes, int]):
    def run(batches):
        state = worker_state("bpe")
        key = (pattern, len(ranks), hash(frozenset(ranks.items())))
        if key not in state:
            state.clear()
            state[key] = Encoder(pattern, ranks)
        encoder = state[key]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encoder.encode([text or "" for text in part["text"].to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["id"], tokens], ["id", "tokens"])
    return run


def _decode(ranks: dict[bytes, int]):
    def run(batches):
        vocabulary = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            texts = [b"".join(map(vocabulary.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b""
                     for x in batch["tokens"]]
            names = [n for n in batch.schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.binary())], [*names, "decoded"])
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every text: one row (id, tokens) per input row, without special tokens.

    Null and empty texts have no tokens. Repeated ids give a row each; other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encode(pattern, ranks), f"id {kind}, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for. Null tokens are empty."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded"]
    return encoded.mapInArrow(_decode(ranks), ", ".join([*kept, "decoded binary"]))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``decode_tokens`` of ``encode_texts``: one row (id, tokens, decoded) per input row.

    Both run in the same Python worker. Two workers for each task would take turns at
    encoding, and each would keep a cache of pieces.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    encode, decode = _encode(pattern, ranks), _decode(ranks)
    return texts.mapInArrow(lambda batches: decode(encode(batches)), f"id {kind}, tokens array<int>, decoded binary")


ship_by_value(__name__)
