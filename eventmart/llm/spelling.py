"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Letters are hashed to a few symbols, which shortens the list of possible edits. Words are
near only if their reduced forms are equal or one edit apart. So each word sends the keys
of its reduced form's neighbourhood, meets the words that have such a reduced form, and
the pair is checked on the words themselves.

Every edit has a reverse: what one word reaches by an insertion, the other reaches by a
deletion. Each word therefore sends the half of its neighbourhood that shortens it or
raises a symbol, and every pair meets exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.session import materialize

SYMBOLS = 8
PIECE = 1 << 16  # letters worked on at once
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, SYMBOLS, dtype=np.uint64)


def reduced_letters(letters: np.ndarray) -> np.ndarray:
    """The symbol (0 to SYMBOLS - 1) of each code point."""
    return ((letters.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(40)) % np.uint64(SYMBOLS)


def neighbourhood(symbols: np.ndarray):
    """Yield arrays of keys: first the reduced word's own, then those of its shortened and raised forms, each once.

    A key is the sum of value * base ** place over the word, so an edit changes it by terms
    that depend only on the sums before and behind it.
    """
    steps = np.full(len(symbols), _BASE, np.uint64)
    steps[:1] = 1
    places = np.cumprod(steps)
    values = _VALUES[symbols]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * places)))
    total, back = sums[-1:], np.uint64(pow(_BASE, -1, 2**64))
    yield total
    # Deleting any letter of a run of equal symbols gives the same word; the run's first stands for all.
    first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    yield sums[first] + (total - sums[first + 1]) * back
    for symbol in range(1, SYMBOLS):
        lower = np.flatnonzero(symbols < symbol)
        yield total + (_VALUES[symbol] - values[lower]) * places[lower]


def _keys(own_only: bool):
    def run(batches):
        for batch in batches:
            ids, keys, held = [], [], 0
            for i, word in zip(batch["id"].to_numpy(), batch["word"].to_pylist()):
                found = neighbourhood(reduced_letters(np.frombuffer(word.encode("utf-32-le"), np.uint32)))
                own = next(found)
                for part in [own] if own_only else found:
                    ids.append(np.full(len(part), i))
                    keys.append(part)
                    held += len(part)
                if held > PIECE * SYMBOLS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])
                    ids, keys, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words (word, n) that are one edit apart, each in both directions: word, n, near, near_n."""
    words = words.select("word", "n", F.xxhash64("word").alias("id"))
    own = words.mapInArrow(_keys(True), "id long, key long")
    sent = words.mapInArrow(_keys(False), "id long, key long")
    same = own.alias("a").join(own.alias("b"), "key").where("a.id < b.id")
    edited = sent.alias("a").join(own.alias("b"), "key").where("a.id != b.id")
    met = same.unionAll(edited).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    a, b = (words.select(F.col("id").alias(x), F.struct("word", "n").alias(f"{x}_word")) for x in "ab")
    pairs = met.join(a, "a").join(b, "b").where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a_word").alias("x"), F.col("b_word").alias("y")),
                                          F.struct(F.col("b_word").alias("x"), F.col("a_word").alias("y")))).alias("p"))
    return both.select("p.x.word", "p.x.n", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root`` to words (word, form): the end of the chain of forms, or the word itself."""
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        links = materialize(links, "word-roots")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Each step doubles the part of the chain that is behind.
        joined = links.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, *, ratio: int = 2) -> DataFrame:
    """Group words (word, n) under their most frequent near form.

    Returns one row per word: word, form, root, n, n_near, form_n. Two words are near if
    they differ by one inserted, deleted or replaced letter. A word's form is its most
    frequent near word (of equally frequent ones the first by code points), if that occurs
    at least ``ratio`` times as often. Words are expected once each and not null.
    """
    words = materialize(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("far", -F.col("best.n") >= ratio * F.col("n"))
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("far"), F.col("best.near")).alias("form"),
                                     F.when(F.col("far"), -F.col("best.n")).alias("form_n")), "word-forms")
    return follow_forms(found).select("word", "form", "root", "n", "n_near", "form_n")


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in ``text``, with A to Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("([a-zÀ-ÿ]+)"))


def spelling_variants(docs: DataFrame, text_col: str = "text", *, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of all texts that have ``min_letters`` letters and occur ``min_count`` times (see ``group_variants``).

    Words are counted over whole texts; null and empty texts have none. Other columns are not read.
    """
    runs = docs.select(F.explode(letter_runs(F.col(text_col).cast("string"))).alias("word")).where(F.char_length("word") >= min_letters)
    return group_variants(runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), ratio=ratio)


ship_by_value(__name__)
