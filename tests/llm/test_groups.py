"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventmart.llm import near_dup, vectors
from eventmart.llm.components import connected_components
from eventmart.llm.near_dup import near_duplicates
from eventmart.llm.vectors import near_vectors


def components(ids, linked):
    """Smallest id reachable from each id, by brute force."""
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def edited_copies(rng, count, words=60):
    """Made-up texts: one base and copies with a few words changed."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(words)] = f"x{rng.randrange(5000)}"
        yield " ".join(copy)


def check_texts(spark, rows, size, percent):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=size, percent=percent)
    got = {r["id"]: r for r in got.collect()}
    sets = {i: shingles(t, size) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    assert {i: r["component"] for i, r in got.items()} == expected
    assert all(r["kept"] == (i == expected[i]) and r["n_shingles"] == len(sets[i]) for i, r in got.items())


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    texts = [t for _ in range(6) for t in edited_copies(rng, 12)]
    texts += ["", None, "  \t\n", "one", "One", "one two", "ONE two", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    monkeypatch.setattr(near_dup, "BLOCK_ROWS", 5)  # so that these small groups are cut into blocks
    check_texts(spark, list(enumerate(texts)), 2, 80)


def test_near_duplicates_odd_tables(spark):
    schema = "doc_id long, text string, id long, component string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c", 9, "x"), (1, "a b c", 9, "x"), (None, "a b c", 9, None), (2, "A b C", 9, None)]
    got = sorted(((r["id"] or 0, r["component"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()))
    assert got == [(0, None, False), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    points = np.concatenate([centres[i % 8] + rng.normal(scale=0.25, size=12) for i in range(120)]).reshape(-1, 12)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(500, points[3].tolist()), (501, (5 * points[3]).tolist())]
    odd = [(600, None), (601, []), (602, [0.0] * 12), (603, [float("nan")] * 12), (604, [None] * 12), (605, [float("inf")] * 12)]
    got = {r["id"]: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    linked = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b]
    expected = components(ids, linked)
    assert {i: (got[i]["n_links"], got[i]["component"]) for i in ids} == {
        i: (int(near[k].sum()) - 1, expected[i]) for k, i in enumerate(ids)}
    assert all((got[i]["n_links"], got[i]["component"], got[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>").withColumn("unit", F.lit(1))).count() == 0


def test_vectors_do_not_travel_once_per_pair_of_blocks(spark, monkeypatch, capsys):
    store = vectors.materialize

    def noted(df, name):
        if name == "near-vectors":
            df.explain()
        return store(df, name)

    monkeypatch.setattr(vectors, "materialize", noted)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 25)
    points = np.random.default_rng(5).normal(size=(100, 3))
    got = {r["id"]: r["n_links"] for r in near_vectors(
        spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")).collect()}
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "unit" not in plan
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert got == {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.9).sum(axis=1))}


def test_vectors_with_negative_and_null_ids(spark):
    rows = [(-5, [1.0, 0.0]), (3, [1.0, 0.1]), (None, [1.0, 0.05]), (-7, [0.0, 1.0]), (None, [-1.0, 0.0])]
    got = {(r["id"], r["n_links"], r["component"], r["kept"]) for r in
           near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), least=0.9).collect()}
    assert got == {(-5, 2, -5, True), (3, 2, -5, False), (None, 2, None, False), (-7, 0, -7, True), (None, 0, None, False)}


def test_texts_are_hashed_few_at_a_time():
    texts = pa.RecordBatch.from_pydict({"id": list(range(1300)), "text": [f"made up words {i}" for i in range(1300)]})
    found = list(near_dup._features(2)(iter([texts])))
    assert max(b.num_rows for b in found) <= 512
    assert [i for b in found for i in b["id"].to_pylist()] == list(range(1300))
