"""Passages, test items, lines, licences, languages and tokens on made-up texts."""

import os
import random

import numpy as np
import pytest

from eventmart.llm import tokens
from eventmart.llm.decontaminate import find_leaks
from eventmart.llm.jobs import SPLIT_PATTERN, vocabulary
from eventmart.llm.language import identify, train
from eventmart.llm.licenses import find_licenses, known_licenses
from eventmart.llm.lines import drop_template_lines
from eventmart.llm.substrings import remove_repeats
from eventmart.llm.tokens import Encoder, decode_tokens, encode_and_decode, encode_texts, merge_piece

DOCS = "doc_id long, text string, tokens string, id string"


def frame(spark, texts, start=0):
    return spark.createDataFrame([(i + start, t, "x", None) for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def test_repeats_match_all_windows(spark):
    rng = random.Random(5)
    passages = [words(rng, n) for n in (7, 8, 9, 30)]
    texts = []
    for _ in range(60):
        text = words(rng, rng.randrange(30))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    texts += [None, "", texts[5], texts[5], "a " * 40]
    got = {r["id"]: r for r in remove_repeats(frame(spark, texts), window=8).collect()}
    first = {}
    for i, text in enumerate(texts):
        own = (text or "").split()
        runs = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        gone = {k + d for k, run in enumerate(runs) if first.get(run, i) < i for d in range(8)}
        for run in runs:
            first.setdefault(run, i)
        left = [w for k, w in enumerate(own) if k not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == (len(own), len(gone), " ".join(left)), i
    assert remove_repeats(frame(spark, [])).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    a, b = " ".join(f"a{i}" for i in range(12)), " ".join(f"b{i}" for i in range(12))
    rows = [(1, a), (1, b), (1, a), (2, "x " + b), (3, "y " * 9), (None, a), (-4, a + " z")]
    got = sorted((r["id"] or 0, r["text"]) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=8).collect())
    assert got == sorted([(1, ""), (1, b), (1, ""), (2, "x"), (3, "y " * 8 + "y"), (0, a), (-4, a + " z")])


def test_leaks_also_when_edited(spark):
    rng = random.Random(6)
    items = [words(rng, 30) for _ in range(5)]
    changed, cut = list(items[1]), items[2][:12] + ["extra"] + items[2][12:20] + items[2][22:]
    changed[4] = changed[17] = changed[25] = "other"
    docs = [words(rng, 50) + x + words(rng, 50) for x in (items[0], changed, cut, [])] + [items[0]] * 3
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (10, "a b")], "item_id long, text string")
    texts = [" ".join(d) for d in docs] + [None, "", "a b"]
    got = {(r["id"], r["item_id"]): r for r in find_leaks(frame(spark, texts), table).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (4, 0), (5, 0), (6, 0)}
    assert got[0, 0]["score"] == 1 and (got[0, 0]["start_word"], got[0, 0]["end_word"]) == (50, 80)
    assert find_leaks(frame(spark, texts), table.limit(0)).count() == 0
    assert find_leaks(frame(spark, []), table).count() == 0


def test_leaks_with_most_word_runs_broken(spark):
    rng = random.Random(10)
    items = [words(rng, 30) for _ in range(2)]
    fifth = [[f"new{i}" if i % 5 == 4 else w for i, w in enumerate(x)] for x in items]
    # Only an edited copy of item 0; of item 1 also whole ones, which hold every run that the edit broke.
    docs = [words(rng, 50) + x + words(rng, 50) for x in (fifth[0], fifth[1], items[1], items[1], items[0][:3])]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r["id"], r["item_id"]) for r in find_leaks(frame(spark, [" ".join(d) for d in docs]), table).collect()}
    assert got == {(0, 0), (1, 1), (2, 1), (3, 1)}


def test_boilerplate_goes_and_copied_documents_stay(spark):
    rng = random.Random(7)
    line = lambda: " ".join(words(rng, 9))
    copied = "\n".join(line() for _ in range(4))
    texts = [f"{line()}\nPage {i} of the old printed manual\n{line()}" for i in range(15)] + [copied] * 15 + [None, "", "alone"] + ["1 2 3"] * 12
    got = {r["doc_id"]: r for r in drop_template_lines(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        kept = text.split("\n") if text else [text]
        assert got[i]["text"] == (f"{kept[0]}\n{kept[2]}" if i < 15 else text)
        assert got[i]["dropped_lines"] == (i < 15)
    assert drop_template_lines(frame(spark, [])).count() == 0
    clashing = frame(spark, texts).selectExpr("doc_id", "text", "doc_id as _id", "id as places", "tokens as dropped_lines")
    again = drop_template_lines(clashing)
    assert again.columns == ["doc_id", "text", "_id", "places", "dropped_lines"]
    assert {r["_id"]: r["text"] for r in again.collect()} == {i: r["text"] for i, r in got.items()}


@pytest.mark.parametrize("block", ["Read on\nAll news of today", "Home\nAbout us here\nWrite to us", "\nShare this page\n"])
@pytest.mark.parametrize("at_end", [True, False])
def test_boilerplate_of_several_lines_goes(spark, block, at_end):
    rng = random.Random(11)
    own = lambda: "\n".join(" ".join(words(rng, 9)) for _ in range(2))
    copied = own() + "\n" + own()
    parts = [(own(), "" if at_end else "\n" + own()) for _ in range(15)]
    # Copies of one document, each with another line changed, keep their text.
    near = [copied.split("\n") for _ in range(12)]
    for i, lines in enumerate(near):
        lines[i % 4] = " ".join(words(rng, 9))
    texts = [f"{a}\n{block}{b}" for a, b in parts] + ["\n".join(x) for x in near]
    got = {r["doc_id"]: r["text"] for r in drop_template_lines(frame(spark, texts), min_documents=8).collect()}
    blank = "\n" * (2 if block.startswith("\n") else 0)
    assert [got[i] for i in range(15)] == [a + blank + b for a, b in parts]
    assert [got[15 + i] for i in range(12)] == texts[15:]


def test_licenses_by_meaning(spark):
    from eventmart.llm.licenses import TEXTS
    mit = "MIT Licence\n\nCopyright (c) 2020 Made Up\n\n" + TEXTS["MIT"][0].replace("license", "licence").upper()
    texts = [mit, "Some code.\nReleased under the MIT License. More text", "LICENSED under the apache license version 2.0!",
             "This talks about licenses", None, ""]
    got = {(r["id"], r["license"]): r["whole_text"] for r in find_licenses(frame(spark, texts), known_licenses(spark)).collect()}
    assert got == {(0, "MIT"): True, (1, "MIT"): False, (2, "Apache-2.0"): True}


def test_full_licenses_and_file_headers(spark):
    from pathlib import Path

    from eventmart.llm import licenses
    full = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"} <= set(full)
    headers = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file',
        "GPL-3.0": "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public"
                   " License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n */\nx = 1",
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy",
        "MIT": "Some words. Released under\nthe MIT License. More",
    }
    texts = [*full.values(), *headers.values()]
    rows = find_licenses(frame(spark, texts), known_licenses(spark)).collect()
    assert {(r["id"], r["license"]) for r in rows if r["whole_text"]} == set(enumerate(full))
    assert {(r["id"] - len(full), r["license"]) for r in rows if r["id"] >= len(full)} == set(enumerate(headers))


def test_language_evidence_is_fused(spark):
    # Made-up languages with letters of their own.
    rng = random.Random(8)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    letters = {"de": "abcdefgh", "fr": "ijklmnop"}
    rows = [(i, say(letters[x], 40), x, None, None) for i, x in enumerate(["de", "fr"] * 60)]
    schema = "doc_id long, text string, lang string, said string, url string"
    model = train(spark.createDataFrame(rows, schema))
    tests = [(i, say(letters[x], 40), x, None, f"http://www.{x}.example.org/{i}") for i, x in enumerate(["de", "fr"] * 20)]
    tests += [(100, "qq", None, "fr-CA", None), (101, "qq", None, None, "https://a.example.de/x"),
              (102, None, None, "fr", None), (103, "12 34", None, "fr", None), (104, say("стуфхц", 40), None, None, None)]
    docs = spark.createDataFrame(tests, schema)
    got = {r["id"]: r for r in identify(docs, model, declared=docs["said"], address=docs["url"]).collect()}
    assert all(got[i]["language"] == x for i, _, x, _, _ in tests[:40])
    assert [got[i]["language"] for i in (100, 101, 102, 103, 104)] == ["fr", "de", None, None, None]
    assert [got[i]["accepted"] for i in (100, 102, 104)] == [True, False, False]


def test_rare_languages_are_known(spark):
    # Made-up languages with letters of their own; one labels 3 of 9,003 texts.
    rng = random.Random(12)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, say("abcdefgh"), "de") for i in range(9000)] + [(9000 + i, say("qrst"), "fr") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs)
    assert set(model) == {"de", "fr"}
    assert [r["language"] for r in identify(docs.where("doc_id >= 9000"), model).collect()] == ["fr"] * 3
    assert train(docs.limit(0)) == {}


def test_held_out_language_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang is not null")
    found = identify(docs, train(docs, rows_per_language=38)).withColumnRenamed("id", "doc_id").join(docs, "doc_id")
    right, total = found.where("language = lang").count(), found.count()
    assert right >= 0.97 * total


def test_tokens_equal_the_usual_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = vocabulary()
    usual = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "a", "the", "ation", "é", "'s", "12", "!", "\r\n", "\xa0", "\x85", "中", "\x1c", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["ab" * 5000, "%" * 70, None, "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_texts(docs, ranks, SPLIT_PATTERN)
    for r in decode_tokens(encoded, ranks).collect():
        text = texts[r["id"]] or ""
        assert r["tokens"] == usual.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert np.array_equal(merge_piece(b" unhappyish", ranks), usual.encode_ordinary(" unhappyish"))
    assert decode_tokens(encode_texts(docs.limit(0), ranks, SPLIT_PATTERN), ranks).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = vocabulary()
    usual = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(tokens, "GROUP_CHARS", 40)
    rng = random.Random(4)
    parts = [" ", "  ", " \n", "\x85", "\x1c", "\u3000", "the", "don't", "é", "12", "!", "中"]
    texts = ["".join(rng.choice(parts) for _ in range(n)) for n in (0, 1, 30, 400, 2000)]
    found = Encoder(SPLIT_PATTERN, ranks).encode(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in found] == [usual.encode_ordinary(x) for x in texts]


def test_encoding_and_decoding_share_a_worker(spark):
    docs = spark.createDataFrame([(1, "low lower"), (2, None), (2, "")], "doc_id long, text string")
    ranks = {bytes([i]): i for i in range(256)} | {b"lo": 256, b"low": 257}
    both = encode_and_decode(docs, ranks, r"\S+|\s+")
    assert sorted(both.collect()) == sorted(decode_tokens(encode_texts(docs, ranks, r"\S+|\s+"), ranks).collect())
    assert both._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
