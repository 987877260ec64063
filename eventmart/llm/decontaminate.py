"""Training documents that hold test items, also edited or paraphrased ones.

1. Every run of SEED_WORDS words of a test item is a seed. All of them start a search,
   since an edited copy may have kept any of them, also just the common ones.
2. Where a document holds a seed, Smith-Waterman alignment of the words around it with the
   item scores the best matching passage. Most phrases of everyday language need none: a
   passage that lacks too many of the item's words can't reach the score.

Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.arrays import text_chunks, window_hashes, word_hashes, word_spans

SEED_WORDS = 3
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
_BITS = 1 << 20


class Seeds:
    """Sorted seed hashes with a bitmap in front, which turns away nearly all other words cheaply."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bitmap = np.zeros(_BITS, bool)
        self.bitmap[(self.hashes % np.uint64(_BITS)).astype(np.int64)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold a seed, and which seed."""
        at = np.flatnonzero(self.bitmap[(grams & np.uint64(_BITS - 1)).astype(np.int64)])
        if not len(self.hashes) or not len(at):
            return at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        hit = self.hashes[seed] == grams[at]
        return at[hit], seed[hit]


def item_words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    start, end, _ = word_spans(data, np.array([0, len(data)]))
    return word_hashes(data, start, end, True)


def seeds_of(words: np.ndarray) -> np.ndarray:
    return window_hashes(words, SEED_WORDS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score as a share of a full match, and the passage words [start, end) it covers."""
    n = len(passage)
    steps = np.arange(n + 1) * -GAP
    score, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, MATCH, MISMATCH)
        skip = score[1:] + GAP
        now, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
        now[1:] = np.maximum(0, np.maximum(diagonal, skip))
        start[1:] = np.where(now[1:] == 0, start[1:], np.where(diagonal >= skip, origin[:-1], origin[1:]))
        # A gap in the item: the best score further left, less one step a word.
        lifted = now + steps
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, np.arange(n + 1), 0))
        score, origin = top - steps, start[source]
        if (peak := int(score.argmax())) and score[peak] > best[0]:
            best = int(score[peak]), int(origin[peak]), peak
    return best[0] / (MATCH * max(1, len(item))), best[1], best[2]


def _search(items: list[tuple[int, np.ndarray]], seeds: Seeds, owners: list[list[tuple[int, int]]], least: float):
    def run(batches):
        for batch in batches:
            ids, out = batch["id"], []
            for row, data, offsets in text_chunks(batch["text"]):
                start, end, first = word_spans(data, offsets)
                words = word_hashes(data, start, end, True)
                at, seed = seeds.find(window_hashes(words, SEED_WORDS))
                text = np.searchsorted(first, at, "right") - 1
                spans: dict[tuple[int, int], list[int]] = {}
                for p, s, t in zip(at.tolist(), seed.tolist(), text.tolist()):
                    if p + SEED_WORDS <= first[t + 1]:
                        for item, offset in owners[s]:
                            spans.setdefault((t, item), []).append(p - offset)
                for (t, item), begins in spans.items():
                    item_id, wanted = items[item]
                    best, slack, lo = (0, 0, 0), len(wanted) // 2 + 1, 0
                    begins.sort()
                    while lo < len(begins):  # seeds that start one passage are aligned together
                        hi = lo + 1
                        while hi < len(begins) and begins[hi] - begins[hi - 1] <= slack:
                            hi += 1
                        a = max(first[t], begins[lo] - slack)
                        b = min(first[t + 1], begins[hi - 1] + len(wanted) + slack)
                        lo = hi
                        if np.isin(wanted, words[a:b]).mean() < least:
                            continue
                        score, x, y = align(wanted, words[a:b])
                        if score > best[0]:
                            best = score, int(a - first[t] + x), int(a - first[t] + y)
                    if best[0] >= least:
                        out.append((ids[row + t].as_py(), item_id, *best))
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "item_id", "score", "start_word", "end_word"])
    return run


FOUND = "id long, item_id long, score double, start_word long, end_word long"


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", *, least: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item whose best alignment reaches ``least`` of a full match.

    Returns id, item_id, score (1 for a word-for-word copy) and the passage as words
    [start_word, end_word) of the document. Letters A-Z count as a-z. Null and blank
    texts hold and are nothing; items with fewer than SEED_WORDS words are too short to be
    told from chance and never match, and a copy must have kept one run of SEED_WORDS words
    of its item. Repeated documents and items each give their own rows. No documents or no
    items give an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    found, block, held = [], [], 0
    for item in wanted.toLocalIterator(prefetchPartitions=False):
        block.append((item["item_id"], item_words(item["text"])))
        held += 8 * len(block[-1][1])
        if held >= BLOCK_BYTES:
            found.append(_block_leaks(texts, block, least))
            block, held = [], 0
    found.append(_block_leaks(texts, block, least))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _block_leaks(texts: DataFrame, items: list[tuple[int, np.ndarray]], least: float) -> DataFrame:
    owners: dict[int, list[tuple[int, int]]] = {}
    for i, (_, words) in enumerate(items):
        for offset, seed in enumerate(seeds_of(words).tolist()):
            owners.setdefault(seed, []).append((i, offset))
    seeds = Seeds(np.array(list(owners), np.uint64))
    return texts.mapInArrow(_search(items, seeds, [owners[h] for h in seeds.hashes.tolist()], least), FOUND)


ship_by_value(__name__)
