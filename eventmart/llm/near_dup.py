"""Near-duplicate documents by MinHash bands, odd sketches and a check of whole shingle sets.

1. Every text becomes its set of word shingles, 128 MinHash samples of it, and an odd
   sketch: a 512-bit map in which each sample flips one bit. Texts with equal sets are
   one class from here on, so copies cost nothing further.
2. Samples are cut into 32 bands of 4. Classes that agree in a band meet, and the
   number of bits in which their sketches differ estimates their similarity; those
   well below the threshold are left out. What remains ties classes into families.
3. Inside a family, whole shingle sets are compared exactly.

Two texts at similarity 0.8 miss each other in all 32 bands once in 20 million cases;
the estimate errs by five standard deviations as rarely. Groups larger than a block
are cut into blocks that meet pairwise in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.arrays import mix, shingle_sets, whole_groups
from eventmart.llm.components import connected_components
from eventmart.session import materialize

BANDS, BAND_ROWS, SKETCH_BITS = 32, 4, 512
SAMPLES = BANDS * BAND_ROWS
BLOCK_ROWS = 256
TEXT_ROWS = 512  # texts hashed at once: the arrays made for them take about 10 KB each

_FACTORS = np.random.default_rng(11).integers(0, 2**31, (2, SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MERGE = np.random.default_rng(13).integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_samples(members: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of 64-bit members."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(out, (_FACTORS[0] * short[i:i + 4096] + _FACTORS[1]).min(axis=1), out=out)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per row of ``samples`` and band."""
    parts = samples.reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
    return mix((parts * _MERGE).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a bitmap: bit b is the parity of the samples that hash to b."""
    n = len(samples)
    at = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    at = at.astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1)


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches may differ before their sets are surely less similar than ``similarity``."""
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / SAMPLES) - 0.02
    flips = 2 * SAMPLES * (1 - max(0.0, least))
    return int(SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** flips) / 2) + 1


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXT_ROWS):
            yield batch.slice(at, TEXT_ROWS)


FEATURES = "id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            n = batch.num_rows
            counts, marks = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            samples = np.zeros((n, SAMPLES), np.uint32)
            for i, members in enumerate(shingle_sets(batch["text"], size)):
                if len(members):
                    counts[i] = len(members)
                    marks[i] = members.sum(dtype=np.uint64), mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                    samples[i] = min_samples(members)
            bands = pa.array(band_keys(samples).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(counts), pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
                pa.array([x.tobytes() for x in odd_sketches(samples)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), bands)],
                ["id", "n_shingles", "set_a", "set_b", "sketch", "bands"])
    return run


def _sets(size: int):
    def run(batches):
        for batch in _few_at_a_time(batches):
            sets = [x.tobytes() for x in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["family"], batch["id"], pa.array(sets, pa.binary())],
                                             ["family", "id", "members"])
    return run


def spanning_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join what the square matrix ``near`` joins, one fewer than each component's size."""
    left, a, b = np.ones(len(near), bool), [], []
    for seed in range(len(near)):
        if not left[seed]:
            continue
        left[seed], queue = False, [seed]
        while queue:
            x = queue.pop()
            new = np.flatnonzero(near[x] & left)
            left[new] = False
            a += [x] * len(new)
            b += new.tolist()
            queue += new.tolist()
    return a, b


def _between(near: np.ndarray, half: int) -> tuple[list[int], list[int]]:
    """Links between the first ``half`` rows and the others that the links within each half don't imply."""
    within = near.copy()
    within[:half, half:] = within[half:, :half] = False
    group = np.arange(len(near))
    for x, y in zip(*spanning_links(within)):
        group[y] = group[x]
    order = np.argsort(group, kind="stable")
    heads, starts = np.unique(group[order], return_index=True)
    met = np.logical_or.reduceat(np.logical_or.reduceat(near[order], starts)[:, order], starts, axis=1)
    a, b = spanning_links(met)
    return heads[a].tolist(), heads[b].tolist()


def _linked(compare):
    """A task over rows sorted by cell and block: ``compare`` gives the matrix of similar rows of one cell."""
    def run(batches):
        for table, bounds in whole_groups(batches, "cell"):
            ids, blocks, payload = table["id"].to_numpy(), table["own"].to_numpy(), table["payload"]
            out_a, out_b = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo > 1:
                    near, half = compare(payload[lo:hi].to_pylist()), int(np.searchsorted(blocks[lo:hi], blocks[hi - 1]))
                    a, b = _between(near, half) if half else spanning_links(near)
                    out_a += ids[lo:hi][a].tolist()
                    out_b += ids[lo:hi][b].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], ["a", "b"])
    return run


def _sketch_test(most: int):
    def near(sketches):
        x = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        return np.bitwise_count(x[:, None] ^ x).sum(axis=2, dtype=np.int64) <= most
    return near


def _set_test(percent: int):
    def near(sets):
        members = [np.frombuffer(x, np.uint64) for x in sets]
        sizes = np.array([len(x) for x in members])
        values, at = np.unique(np.concatenate(members), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        out, mark = np.zeros((len(sets), len(sets)), bool), np.zeros(len(values), np.int64)
        for i in range(len(sets)):
            own = at[starts[i]: starts[i] + sizes[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[at[starts[i]:]], starts[i:] - starts[i])
            out[i, i:] = out[i:, i] = 100 * common >= percent * (sizes[i] + sizes[i:] - common)
            mark[own] = 0
        return out
    return near


def link_groups(rows: DataFrame, compare) -> DataFrame:
    """Links (a, b) that join the similar rows of each group of ``rows`` (grp, size, id, payload).

    A group above BLOCK_ROWS rows is cut into blocks, and each pair of blocks is a cell
    of its own, so no task holds more than two blocks at once and none gets a whole
    large group. Links within a block come from the cell that holds it alone.
    """
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    cells = (rows.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("grp", F.least("own", other), F.greatest("own", other)).alias("cell"), "own", "id", "payload"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "own")
            .mapInArrow(_linked(compare), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have intersection / union of at least ``percent`` %.

    Returns one row per input row: id, n_shingles, component (the smallest id reachable
    over links, the row's own included) and kept (whether it is that row). Letters A-Z
    count as a-z. A text with fewer words than a shingle is one shingle; null, empty and
    blank texts have none and are linked with nothing. Rows that share an id are one
    document. Rows with a null id have a null component and are not kept. Other columns
    are not read; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = materialize(texts.mapInArrow(_features(shingle_words), FEATURES), "shingles")
    named = found.where("n_shingles > 0 and id is not null")
    classes = materialize(
        named.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"),
                                            F.first("bands").alias("bands")), "classes")

    banded = classes.select("id", F.explode("bands").alias("grp"))
    shared = banded.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    meeting = banded.join(shared, "grp").join(classes.select("id", F.col("sketch").alias("payload")), "id")
    families = connected_components(link_groups(meeting, _sketch_test(most_differing_bits(percent / 100))))
    families = materialize(families.withColumnRenamed("component", "family"), "families")

    # Families grow with the documents, so they are never broadcast, whatever their size today.
    sets = (texts.join(families.hint("merge"), "id").select("family", "id", "text")
            .mapInArrow(_sets(shingle_words), "family long, id long, members binary").where("length(members) > 0"))
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    grouped = sets.join(sizes, "family").select(F.col("family").alias("grp"), "size", "id", F.col("members").alias("payload"))
    components = connected_components(link_groups(grouped, _set_test(percent)))

    named_classes = (classes.select("set_a", "set_b", "id").join(components, "id", "left")
                     .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (found.join(named_classes, ["set_a", "set_b"], "left")
            .select("id", "n_shingles", own.alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False))))


ship_by_value(__name__)
