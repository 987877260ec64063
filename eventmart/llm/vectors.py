"""Near-duplicate vectors by an epsilon grid order join.

Vectors at a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each other once
scaled to length 1. They are sorted by their cells in a grid of width epsilon over the
leading principal dimensions, and the sequence is stored in blocks, a file each. Pairs of
blocks whose extents lie further apart than epsilon never meet. For the others a task reads
both files, so no vector is sent or stored once per pair. They are halved again and again,
with the same test for each pair of intervals, and what remains is compared exactly.
Equal vectors are one from the start and count as often as they occur.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.components import connected_components
from eventmart.llm.near_dup import spanning_links
from eventmart.session import materialize

GRID_DIMENSIONS = 8
FIT_ROWS = 20_000
BLOCK_ROWS = 2048
LEAF_ROWS = 256
TASK_PAIRS = 32


def principal_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` directions in which unit vectors vary most, as columns."""
    if len(rows) < 2:
        return np.eye(rows.shape[1], min(count, rows.shape[1]))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    _, axes = np.linalg.eigh(np.cov(unit.T).reshape(rows.shape[1], rows.shape[1]))
    return axes[:, ::-1][:, :count]


def _unit(column: pa.Array, size: int) -> np.ndarray:
    out = np.zeros((len(column), size))
    for i, vector in enumerate(column):
        own = vector.values.to_numpy()
        out[i, : len(own)] = own
    out /= np.abs(out).max(axis=1, keepdims=True)  # very large and small components keep a finite length
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _place(axes: np.ndarray, epsilon: float):
    def run(batches):
        for batch in batches:
            unit = _unit(batch["vector"], len(axes))
            spot = unit @ axes
            cells = np.floor(spot / epsilon).astype(np.int32)
            width = axes.shape[1]
            ends = pa.array(np.arange(len(unit) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n"], pa.ListArray.from_arrays(ends, pa.array(cells.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(spot.ravel())), pa.array([x.tobytes() for x in unit], pa.binary())],
                ["id", "n", "cells", "spot", "unit"])
    return run


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.sqrt((gap * gap).sum()))


def _block(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, counts and unit vectors of a stored block, in its order."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_input_file(path) as source:
        table = pyarrow.parquet.read_table(source, columns=["id", "n", "unit"])
    ids = table["id"].to_numpy()
    return ids, table["n"].to_numpy(), np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)


def _compare(axes: np.ndarray, least: float, epsilon: float):
    def run(batches):
        name = own = None
        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                if a != name:  # pairs come sorted by their first block
                    name, own = a, _block(a)
                ids, counts, unit = own if a == b else map(np.concatenate, zip(own, _block(b)))
                middle = 0 if a == b else len(own[0])
                spot, links = unit @ axes, np.zeros(len(ids), np.int64)
                out_a, out_b = [], []

                def join(a: int, b: int, c: int, d: int) -> None:
                    """Rows a to b with rows c to d, which are the same or come later."""
                    if _apart(spot[a:b], spot[c:d]) > epsilon:
                        return
                    if max(b - a, d - c) > LEAF_ROWS:
                        m, n = (a + b) // 2, (c + d) // 2
                        if (a, b) == (c, d):
                            join(a, m, a, m), join(a, m, m, b), join(m, b, m, b)
                        elif b - a >= d - c:
                            join(a, m, c, d), join(m, b, c, d)
                        else:
                            join(a, b, c, n), join(a, b, n, d)
                        return
                    near = unit[a:b] @ unit[c:d].T >= least
                    if (a, b) == (c, d):
                        np.fill_diagonal(near, True)
                    elif not near.any():
                        return
                    links[a:b] += near @ counts[c:d]
                    if (a, b) != (c, d):
                        links[c:d] += counts[a:b] @ near
                        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                        square = np.zeros((len(rows) + len(columns),) * 2, bool)
                        square[: len(rows), len(rows):] = near[np.ix_(rows, columns)]
                        near, names = square | square.T, np.concatenate([ids[a:b][rows], ids[c:d][columns]])
                    else:
                        names = ids[a:b]
                    x, y = spanning_links(near)
                    out_a.extend(names[x].tolist())
                    out_b.extend(names[y].tolist())

                join(0, len(ids), 0, len(ids)) if not middle else join(0, middle, middle, len(ids))
                met = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[met], np.array(out_a, np.int64)])),
                     pa.array([None] * len(met) + out_b, pa.int64()),
                     pa.array(np.concatenate([links[met], np.zeros(len(out_a), np.int64)]))], ["a", "b", "links"])
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, least: float = 0.9) -> DataFrame:
    """Group vectors linked by a cosine of at least ``least``, computed in double precision.

    Returns one row per input row: id, n_links (other rows linked directly), component
    (the smallest id reachable, the row's own included) and kept (whether it is that
    row). Null, empty and zero vectors and those with a null or non-finite component are
    linked with nothing. A shorter vector counts as if zeros followed. Rows that share an
    id are one vertex but count each as a link; rows with a null id count as links, have
    no component and are not kept. The axes are fitted on FIT_ROWS vectors; they decide
    what is skipped as too far, never what is linked.
    """
    epsilon = math.sqrt(2 - 2 * least) + 1e-6
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.withColumn("vector", F.when(sound, F.col("vector"))), "vectors")
    distinct = materialize(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count("*").alias("n"))
                           .withColumn("class", F.xxhash64("vector")), "classes")
    total, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"), F.col("id").isNotNull().alias("kept"))

    sample = np.zeros((min(total, FIT_ROWS), size))
    for i, (vector,) in enumerate(distinct.select("vector").limit(FIT_ROWS).collect()):
        sample[i, : len(vector)] = np.array(vector) / max(map(abs, vector))
    axes = principal_axes(sample, GRID_DIMENSIONS)
    width = axes.shape[1]
    cells = [F.col("cells")[i] for i in range(width)]
    placed = (distinct.select(F.col("class").alias("id"), "n", "vector")
              .mapInArrow(_place(axes, epsilon), "id long, n long, cells array<int>, spot array<double>, unit binary"))
    parts = max(1, math.ceil(total / BLOCK_ROWS))
    ordered = placed.repartitionByRange(parts, *cells, "id").sortWithinPartitions(*cells, "id")
    ordered = materialize(ordered.drop("cells"), "grid-order").withColumn("block", F.input_file_name())

    extents = ordered.groupBy("block").agg(*[f(F.col("spot")[i]).alias(f"{f.__name__}{i}") for i in range(width) for f in (F.min, F.max)])
    extents = materialize(extents, "extents")
    # Blocks can only be near if they reach the same or neighbouring cells of the first dimension.
    reach = extents.withColumn("cell", F.explode(F.sequence(F.floor(F.col("min0") / epsilon), F.floor(F.col("max0") / epsilon))))
    wide = extents.withColumn("cell", F.explode(F.sequence(F.floor(F.col("min0") / epsilon) - 1, F.floor(F.col("max0") / epsilon) + 1)))
    gap = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"x.min{i}") - F.col(f"y.max{i}"), F.col(f"y.min{i}") - F.col(f"x.max{i}")), 2)
               for i in range(width)), F.lit(0.0))
    pairs = reach.alias("x").join(wide.alias("y"), "cell").where(gap <= epsilon ** 2)
    pairs = pairs.select(F.least("x.block", "y.block").alias("a"), F.greatest("x.block", "y.block").alias("b")).distinct()
    pairs = materialize(pairs, "block-pairs")
    count = pairs.count()
    tasks = max(math.ceil(count / TASK_PAIRS), min(count, 2 * vectors.sparkSession.sparkContext.defaultParallelism))
    met = (pairs.repartitionByRange(tasks, "a", "b").sortWithinPartitions("a", "b")
           .mapInArrow(_compare(axes, least, epsilon), "a long, b long, links long"))
    met = materialize(met, "near-vectors")

    # Classes go by hash while they meet; their rows' ids name the components.
    links = met.where("b is null").groupBy(F.col("a").alias("class")).agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(met.where("b is not null")).withColumnRenamed("id", "class")
    heads = distinct.where("id is not null").join(groups, "class").groupBy("component").agg(F.min("id").alias("head"))
    named = (distinct.join(links, "class").join(groups.join(heads, "component"), "class", "left")
             .select("vector", "n_links", F.coalesce("head", "id").alias("head")))
    out = rows.join(named, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("head", "id")).alias("component"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False)))


ship_by_value(__name__)
