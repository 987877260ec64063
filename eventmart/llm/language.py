"""The language of texts by Bayesian fusion of what the text, its markup, its address and its host say.

* Text: runs of three bytes under one smoothed frequency table per language. A further
  table gives every run the same chance; it wins for texts in no known language.
* Declared language: right in DECLARED_RIGHT of all cases.
* Address suffix: a country's suffix favours its languages.
* Host: the languages of all its texts, by grouped aggregation. Few texts say little, so
  each level (host, its domain, ..., everything) is smoothed towards the next wider one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.arrays import text_chunks
from eventmart.session import materialize

BUCKETS = 1 << 16
# Each language trains on this many texts at least, or all it has, and on about twice as many at most.
TRAINING_ROWS = 2000
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.8
HOST_WEIGHT = 20.0
# Neighbouring runs of bytes overlap, so they count as a third of the evidence each.
RUN_WEIGHT = 1 / 3
# Country suffixes of web addresses and the language most common there.
SUFFIXES = {"de": "de", "at": "de", "li": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es",
            "pe": "es", "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt",
            "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "cn": "zh", "kr": "ko"}

# Letters as bytes: A-Z as a-z, and all other ASCII signs, which no language owns, as a space.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _runs(data: np.ndarray) -> np.ndarray:
    x = _LETTERS[data]
    return ((x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(16)


_BLANK = int(_runs(np.full(3, 32, np.uint8))[0])


def _count_runs(languages: list[str]):
    def run(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            own = [languages.index(x) for x in batch["language"].to_pylist()]
            for row, data, offsets in text_chunks(batch["text"]):
                for i in range(len(offsets) - 1):
                    if offsets[i + 1] - offsets[i] > 2:
                        total[own[row + i]] += np.bincount(_runs(data[offsets[i]: offsets[i + 1]]), minlength=BUCKETS)
        for i, counts in enumerate(total):
            met = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(met), i)), pa.array(met), pa.array(counts[met])],
                                             ["language", "run", "n"])
    return run


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
          *, rows_per_language: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Log frequency of each run of bytes per language, from labelled texts drawn by a hash.

    Every language that labels a text is known. Each halving of the hash range halves a
    language's texts; it is halved as long as ``rows_per_language`` are left.
    """
    texts = (labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(language_col).alias("language"))
             .withColumn("halvings", 64 - F.length(F.bin(F.xxhash64("id", "text")))))
    left: dict[str, int] = {}
    least: dict[str, int] = {}
    for language, halvings, n in sorted(texts.groupBy("language", "halvings").count().collect(), reverse=True):  # 65 rows a language at most
        if left.get(language, 0) < rows_per_language:
            left[language] = left.get(language, 0) + n
            least[language] = halvings
    drawn = labelled.sparkSession.createDataFrame(list(least.items()), "language string, least int")
    texts = materialize(texts.join(F.broadcast(drawn), "language").where("halvings >= least").select("text", "language"), "training-texts")
    languages = sorted(least)
    counts = np.full((len(languages), BUCKETS), 0.5)
    counted = texts.mapInArrow(_count_runs(languages), "language long, run long, n long").groupBy("language", "run").agg(F.sum("n"))
    for language, run, n in counted.collect():  # one row per language and bucket at most
        counts[language, run] += n
    return dict(zip(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)))


def _score(model: dict[str, np.ndarray]):
    tables = np.stack([*model.values(), np.full(BUCKETS, -math.log(BUCKETS), np.float32)]) if model else np.zeros((1, BUCKETS))
    tables[:, _BLANK] = 0

    def run(batches):
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(tables)))
            for row, data, offsets in text_chunks(batch["text"]):
                if len(data) < 3:
                    continue
                runs = _runs(data)
                starts, ends = np.minimum(offsets[:-1], len(runs)), np.clip(offsets[1:] - 2, 0, len(runs))
                for k, table in enumerate(tables):
                    sums = np.concatenate(([0.0], np.cumsum(table[runs], dtype=np.float64)))
                    scores[row: row + len(starts), k] = np.where(ends > starts, sums[ends] - sums[np.minimum(starts, ends)], 0)
            ends = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * len(tables))
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), pa.ListArray.from_arrays(ends, pa.array(scores.ravel() * RUN_WEIGHT))],
                                             [*rest, "evidence"])
    return run


def declared_language(html: Column) -> Column:
    """The language that a page's html element declares, or null."""
    return F.nullif(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1), F.lit(""))


def host_of(address: Column) -> Column:
    """The host of a web address; other names stay as they are."""
    return F.lower(F.regexp_replace(address, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?|[:/?#].*$", ""))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _posterior(evidence: Column) -> Column:
    parts = _let(evidence, lambda e: _let(F.array_max(e), lambda top: F.transform(e, lambda x: F.exp(x - top))))
    return _let(parts, lambda p: _let(_sum(p), lambda total: F.transform(p, lambda x: x / total)))


def identify(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             declared: Column | None = None, address: Column | None = None) -> DataFrame:
    """One row per input row: id, language, confidence and accepted.

    ``declared`` and ``address`` are columns of ``docs``; nulls and unknown values say
    nothing. The language is null, and the row not accepted, if the text holds no letter
    (null and empty ones included) or is more likely in no known language.
    Confidence is the posterior probability. Repeated rows each count for their host.
    """
    languages = [*model, None]
    size = len(languages)
    nothing = F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.lower(F.substring_index(nothing if declared is None else declared, "-", 1)).alias("declared"),
                       host_of(nothing if address is None else address).alias("host"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = materialize(
        rows.withColumn("has_text", F.col("text").rlike(r"\p{L}"))
        .mapInArrow(_score(model), f"id {kind}, declared string, host string, has_text boolean, evidence array<double>"), "language-evidence")

    # Levels of a host from itself to everything: a.b.org, b.org, org, "".
    labels = F.split("host", r"\.")
    levels = F.concat(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")), F.array(F.lit("")))
    hosts = (scored.where("has_text").withColumn("host", F.coalesce("host", F.lit(""))).withColumn("share", _posterior(F.col("evidence")))
             .groupBy("host").agg(*[F.sum(F.col("share")[i]).alias(f"n{i}") for i in range(size)]))
    hosts = materialize(hosts, "host-languages")
    level_sums = (hosts.select("*", F.explode(F.array_distinct(levels)).alias("level")).groupBy("level")
                  .agg(F.array(*[F.sum(f"n{i}") for i in range(size)]).alias("counts")))
    flat = F.array(*[F.lit(1.0 / size)] * size)

    def narrower(prior: Column, counts: Column) -> Column:
        return _let(_sum(counts), lambda total: F.zip_with(prior, counts, lambda p, n: (n + HOST_WEIGHT * p) / (total + HOST_WEIGHT)))

    steps = (hosts.select("host", F.posexplode(F.array_distinct(levels)).alias("depth", "level")).join(level_sums, "level")
             .groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("depth"), "counts"))).alias("steps")))
    priors = steps.select("host", F.aggregate("steps", flat, lambda prior, s: narrower(prior, s["counts"])).alias("prior"))

    def says(value: Column, right: float) -> Column:
        known = value.isin(*model) if model else F.lit(False)
        wrong = (1 - right) / max(1, size - 1)
        return F.array(*[F.when(known, F.when(value == x, math.log(right)).otherwise(math.log(wrong))).otherwise(0.0) if x else
                         F.when(known, math.log(wrong)).otherwise(0.0) for x in languages])

    suffix = F.element_at(F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair]), F.substring_index("host", ".", -1))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.col("evidence"), F.transform("prior", lambda p: F.log(p))),
                add(says(F.coalesce("declared", F.lit("")), DECLARED_RIGHT),
                    says(F.when(F.col("host").contains("."), F.coalesce(suffix, F.lit(""))).otherwise(""), SUFFIX_RIGHT)))
    found = (scored.withColumn("host", F.coalesce("host", F.lit(""))).join(priors, "host", "left")
             .withColumn("prior", F.coalesce("prior", flat)).withColumn("posterior", _posterior(fused)))
    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    language = F.when(F.col("has_text"), F.element_at(F.array(*[F.lit(x).cast("string") for x in languages]), best))
    return (found.select("id", language.alias("language"), F.when(F.col("has_text"), F.array_max("posterior")).alias("confidence"))
            .withColumn("accepted", F.col("language").isNotNull()))


ship_by_value(__name__)
