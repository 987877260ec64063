"""Vector codes, spelling variants and secret scans, each against a plain version."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import secret_scan, spelling
from eventmart.llm.vector_codes import encode_vectors, train_codebooks

VECTORS = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(vectors, parts, entries, rounds, scale=4096):
    """The same training, with every part compared with every entry in plain Python."""
    kept = sorted((i, v) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // parts)
    cut = [[[int(np.floor(scale * x)) for x in (v + [0.0] * (parts * width))[p * width: (p + 1) * width]] for p in range(parts)] for _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for c in cut:
                own[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(o) for x in zip(*o)] if o else e for o, e in zip(own, books[p])]
    out = {}
    for (i, _), c in zip(kept, cut):
        found = [nearest(c[p], books[p]) for p in range(parts)]
        out.setdefault(i, []).append(("".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found)))
    return books, out


def test_vector_codes_equal_a_plain_training(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.choice([-0.5, -0.1, 0.0, 0.2, 0.7], 12).tolist()) for i in range(-20, 400)]
    rows += [(401, [0.3] * 12)] * 200 + [(500, None), (501, [0.1, None]), (502, [float("nan")] * 12), (503, [float("inf")]), (504, []), (505, [0.25, 1.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS).repartition(5)
    books = train_codebooks(table, parts=4, entries=6, rounds=4)
    expected_books, expected = plain_codes(rows, 4, 6, 4)
    assert books.tolist() == expected_books
    got = {}
    for r in encode_vectors(table, books).collect():
        got.setdefault(r["id"], []).append((r["code"], r["error"]))
    assert got == expected


def test_vector_codes_of_an_empty_table(spark):
    table = spark.createDataFrame([(1, None, None, None)], VECTORS)
    for rows in (table, table.limit(0)):
        assert encode_vectors(rows, train_codebooks(rows)).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abcdé") for _ in range(rnd.randint(5, 8))): rnd.choice([3, 4, 6, 8, 12, 25, 60]) for _ in range(700)}
    words |= {"a" * 3000: 5, "a" * 3001: 10, "zzzzz": 3}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: f if f and words[f] >= 2 * words[a] else None for a, f in form.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(table).collect()}
    assert got == {a: (form[a], root(a), words[a], len(near[a]), words[form[a]] if form[a] else None) for a in words}


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Straße straße, STRAßE strase_strase", 1), (2, None, 1), (3, "", 1), (4, "x " * 50_000 + "strase", 1)],
                                 "doc_id long, text string, word int")
    got = {r["word"]: r["n"] for r in spelling.spelling_variants(docs).collect()}
    assert got == {"straße": 3, "strase": 3}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


# All secrets here are made up for the test.
PIECES = ["token", "password", "Secret", '"', "'", " ", "=", ":", "abcdef0123456789", "AKIA", "ABCD1234ABCD1234", "é", "deadbeef" * 3,
          "ghp_", "x" * 36, ",", "\n", "api_key", "apikey", "ß漢", "eyJ", ".", "-----BEGIN ", "PRIVATE KEY-----"]


def searched(text):
    """The spans that a search with each rule's own expression finds."""
    out = []
    for number, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(rule.pattern.replace("{24,}", "+"), text):
            if len(m[m.lastindex or 0]) >= rule.least:
                out.append((m.start(), number, m.end()))
    return [(secret_scan.RULES[n].kind, start, end) for start, n, end in sorted(out)]


def test_secrets_equal_a_search_for_each_rule(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", "token" + " " * 20_000 + "= secretsecret", "token=token: longsecret", "a" * 200_000, "é" * 30_000 + "password: hunter22"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in secret_scan.find_secrets(docs).collect():
        assert [tuple(s) for s in r["spans"]] == searched(texts[r["id"]] or ""), texts[r["id"]]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_rules_outside_the_supported_forms_are_refused():
    for pattern in ("^x", "é", r"\bx", r"(?=x)y"):
        with pytest.raises(ValueError):
            secret_scan.compile_rules((secret_scan.Rule("own", pattern, 1),))
