"""Removal of passages that other documents already hold, by winnowed anchors.

Any run of ``window`` words contains an anchor: its run of ANCHOR_WORDS words with the
smallest hash. Equal passages choose equal anchors, so

1. documents meet on the anchors that more than one of them has (about one word in six
   is sent for that);
2. from each shared anchor the match is extended both ways: every full window around it
   is looked up, and kept if a document with a smaller id has the same words;
3. overlapping windows merge into maximal repeats, which are cut out.

Only hashes of windows and document ids travel. Which windows a document must lose depends
on nothing else, and their places are found again when its text is cut.

The result equals a comparison of all windows with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.arrays import text_chunks, window_hashes, word_hashes, word_spans
from eventmart.session import materialize

ANCHOR_WORDS = 4


def windows_and_anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies in one text, and the hash of the window's anchor."""
    size = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.lib.stride_tricks.sliding_window_view(window_hashes(words, size), window - size + 1)
    end_of_text = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(runs)) + window <= end_of_text[: len(runs)])
    return starts, runs.min(axis=1)[starts]


def _anchors(window: int):
    def run(batches):
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch["text"]):
                begin, end, first = word_spans(data, offsets)
                starts, anchors = windows_and_anchors(word_hashes(data, begin, end, False), first, window)
                text = np.searchsorted(first, starts, "right") - 1
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[new].view(np.int64)), pa.array(ids[row + text[new]].astype(np.int64))], ["anchor", "id"])
    return run


def _windows(window: int):
    def run(batches):
        for batch in batches:
            ids, shared = batch["id"].to_numpy(), batch["anchors"]
            for row, data, offsets in text_chunks(batch["text"]):
                begin, end, first = word_spans(data, offsets)
                words = word_hashes(data, begin, end, False)
                starts, anchors = windows_and_anchors(words, first, window)
                hashes, bounds = window_hashes(words, window), np.searchsorted(starts, first)
                for i in range(len(offsets) - 1):
                    lo, hi = bounds[i], bounds[i + 1]
                    met = np.isin(anchors[lo:hi], shared[row + i].values.to_numpy().view(np.uint64))
                    at = starts[lo:hi][met]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), ids[row + i]))], ["hash", "id"])
    return run


def _cut(window: int):
    def run(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for row, data, offsets in text_chunks(batch["text"]):
                begin, end, first = word_spans(data, offsets)
                hashes = window_hashes(word_hashes(data, begin, end, False), window)
                for i in range(len(offsets) - 1):
                    words = left = data[offsets[i]: offsets[i + 1]].tobytes().split()
                    repeated = batch["hashes"][row + i]
                    if repeated.is_valid:
                        own = hashes[first[i]: max(first[i], first[i + 1] - window + 1)]
                        at = np.flatnonzero(np.isin(own, repeated.values.to_numpy().view(np.uint64)))
                        gone = np.zeros(len(words) + 1, np.int64)
                        gone[at] += 1
                        gone[at + window] -= 1
                        left = [words[k] for k in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                    counts.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50) -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Returns one row per input row: id, n_words, n_removed and text, the words left joined
    by one space. Runs are judged on the input, not on what is left. Null texts have no
    words. Rows that share an id are one document and don't repeat each other; rows with
    a null id stay whole. Other columns are not read; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    anchors = texts.where("id is not null").mapInArrow(_anchors(window), "anchor long, id long")
    # Both readers below share one shuffle and one pass over the texts, as long as neither adds a filter of its own.
    anchors = anchors.where("anchor is not null and id is not null").repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    met = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    windows = materialize(texts.join(met, "id").mapInArrow(_windows(window), "hash long, id long"), "windows")
    holders = windows.groupBy("hash").agg(F.min("id").alias("holder"), F.max("id").alias("last")).where("holder < last")
    # Stored, since Spark splits a very common window's rows only if the other side of the join isn't aggregated in the same stage.
    holders = materialize(holders.select("hash", "holder"), "window-holders")
    repeats = windows.join(holders, "hash").where("id > holder").groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    repeats = materialize(repeats, "repeats")  # frees the windows' shuffle before the texts are shuffled
    return (texts.join(repeats, "id", "left").select("id", "text", "hashes")
            .mapInArrow(_cut(window), "id long, n_words long, n_removed long, text string"))


ship_by_value(__name__)
