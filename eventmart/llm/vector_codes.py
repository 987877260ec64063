"""Short codes for vectors: each part of a vector is replaced by the nearest of a few trained entries.

Vectors are scaled to integers and cut into equal parts. The distinct parts are sorted,
which makes them a trie: parts that begin alike stand together. A depth-first walk carries
the squared distances to all entries along, so a common beginning is measured once; at a
leaf the smallest distance names the entry. Training runs this walk a fixed number of
times over a stored, sorted table; only sums per entry leave the tasks.

All arithmetic is on integers, so the result doesn't depend on how the rows are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.session import materialize

LARGEST = 1 << 27  # integers are held to this size, so that distances fit 64 bits


def sound(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled_parts(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Vectors as integers floor(scale * x), shaped (rows, parts, width); short vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), parts * width))
    out[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
    return np.clip(np.floor(out * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), parts, width)


def walk_trie(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equally near ones) and its squared distance for sorted ``rows``."""
    codes, errors = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    stack = [(0, len(rows), 0, np.zeros(len(entries), np.int64))] if len(rows) else []
    while stack:
        lo, hi, depth, so_far = stack.pop()
        if depth == rows.shape[1]:
            codes[lo:hi], errors[lo:hi] = so_far.argmin(), so_far.min()
            continue
        values = rows[lo:hi, depth]
        starts = lo + np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        ends = np.append(starts[1:], hi)
        reached = so_far + (rows[starts, depth][:, None] - entries[:, depth]) ** 2
        alone = ends - starts == 1
        if alone.any():  # nothing is shared below these, so their remaining steps are taken at once
            at, distances = starts[alone], reached[alone]
            for d in range(depth + 1, rows.shape[1]):
                distances += (rows[at, d][:, None] - entries[:, d]) ** 2
            codes[at], errors[at] = distances.argmin(axis=1), distances.min(axis=1)
        stack.extend((starts[i], ends[i], depth + 1, reached[i]) for i in np.flatnonzero(~alone))
    return codes, errors


def _distinct_parts(parts: int, width: int, scale: int):
    def run(batches):
        for batch in batches:
            cut = scaled_parts(batch["vector"], parts, width, scale)
            for position in range(parts if len(cut) else 0):
                rows, counts = np.unique(cut[:, position], axis=0, return_counts=True)
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), position, np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(rows.ravel().astype(np.int32))), pa.array(counts)],
                    ["position", "part", "n"])
    return run


def _entry_sums(books: np.ndarray):
    """Per entry the number of its parts and their sum by component, as (cell, total) of a flat array."""
    def run(batches):
        totals = np.zeros(books.shape[:2] + (books.shape[2] + 1,), np.int64)
        for batch in batches:
            position, counts = batch["position"].to_numpy(), batch["n"].to_numpy()
            rows = batch["part"].flatten().to_numpy().astype(np.int64).reshape(len(position), -1)
            for p in np.unique(position):
                own = slice(*np.searchsorted(position, [p, p + 1]))
                codes, _ = walk_trie(rows[own], books[p])
                np.add.at(totals[p], codes, np.column_stack([rows[own] * counts[own, None], counts[own]]))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])
    return run


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, parts: int = 8,
                    entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Entries for each part position, as integers shaped (parts, entries, components of a part).

    The vectors with the smallest ids are the first entries. Each round gives every part to
    its nearest entry and moves the entry to the floor of its parts' mean; an entry without
    parts stays. Unsound vectors (see ``sound``) are passed over; fewer vectors than
    ``entries`` give as many entries. A length that ``parts`` doesn't divide is filled up with zeros.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(sound(F.col("vector")))
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    books = scaled_parts(first["vector"], parts, width, scale).transpose(1, 0, 2)
    if not books.size:
        return books
    # Equal parts are counted within each task first, so that a frequent one sends few rows.
    distinct = rows.select("vector").mapInArrow(_distinct_parts(parts, width, scale), "position int, part array<int>, n long")
    trie = materialize(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "vector-parts")
    for _ in range(rounds):
        sums = trie.mapInArrow(_entry_sums(books), "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")))
        totals = np.zeros(books.shape[0] * books.shape[1] * (width + 1), object)
        for cell, total in sums.collect():  # one number for each component of each entry
            totals[cell] = int(total)
        totals = totals.reshape(books.shape[:2] + (width + 1,))
        counts = totals[:, :, -1:]
        books = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books).astype(np.int64)
    return books


def _codes(books: np.ndarray, scale: int):
    def run(batches):
        for batch in batches:
            cut = scaled_parts(batch["vector"], len(books), books.shape[2], scale)
            codes, errors = np.zeros(cut.shape[:2], np.uint8), np.zeros(len(cut), np.int64)
            for position, entries in enumerate(books):
                order = np.lexsort(cut[:, position].T[::-1])
                codes[order, position], distances = walk_trie(cut[order, position], entries)
                errors[order] += distances
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                [*batch.schema.names[:-1], "code", "error"])
    return run


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", *,
                   label_col: str = "label", scale: int = 4096) -> DataFrame:
    """Codes of all sound vectors: id, label, code (two hex digits for each part's entry) and error (squared distance).

    Null vectors and those with a null or non-finite component give no row. Repeated rows
    are each encoded. Other columns are not read; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(sound(F.col("vector")))
    label = dict(rows.dtypes)["label"]
    if not books.shape[1]:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    return rows.mapInArrow(_codes(books, scale), f"id long, label {label}, code string, error long")


ship_by_value(__name__)
