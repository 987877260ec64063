"""Search-text segmentation into distinct keywords.

Text is Unicode-normalised by compatibility (NFKC: full-width forms become plain)
and lower-cased. Runs of Latin letters and digits are tokens; each run of Han
characters is cut left to right by longest match against a dictionary table, a
character matching no word being its own token; anything else separates.

Only distinct texts are segmented, and the Han cutting is plain Spark: every
run position is paired with its candidate substrings, matched to the dictionary
with a join, and the greedy left-to-right cut is a SQL ``aggregate`` over the
run's positions. The one Python step is the NFKC normalisation, applied as an
Arrow-batched pandas UDF to distinct texts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.operators.skew import keyed_lookup

from eventmart.functions.shipping import ship_by_value

ship_by_value(__name__)

# Words above this count are joined by shuffle instead of broadcast.
BROADCAST_WORDS_LIMIT = 2_000_000

TOKEN_PATTERN = r"[\p{IsLatin}0-9]+|\p{IsHan}+"
HAN_RUN = r"^\p{IsHan}+$"


@F.pandas_udf(T.StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """NFKC-normalise and lower-case text (null stays null)."""
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def _maybe_broadcast(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def segment_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Cut distinct Han runs (column ``run``) by forward longest match.

    Returns run, tokens (array<string>, in order).
    """
    stats = words.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("word")).alias("m")).first()
    n_words, max_len = int(stats["n"]), int(stats["m"] or 1)
    dictionary = _maybe_broadcast(words.select(F.col("word").alias("cand")).distinct(), n_words,
                                  BROADCAST_WORDS_LIMIT)
    runs = runs.withColumn("n", F.length("run"))
    cands = (runs.select("run", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
             .select("run", "i", F.explode(F.sequence(
                 F.lit(1), F.least(F.lit(max_len), F.col("n") - F.col("i") + 1))).alias("len"))
             .withColumn("cand", F.expr("substring(run, i, len)")))
    hits = (cands.join(dictionary, "cand", "inner")
            .groupBy("run", "i").agg(F.max("len").alias("len")))
    longest = (hits.groupBy("run")
               .agg(F.map_from_entries(F.collect_list(F.struct("i", "len"))).alias("m")))
    cut = runs.join(longest, "run", "left")
    greedy = F.expr("""
        aggregate(sequence(1, n),
                  named_struct('nxt', 1, 'toks', cast(array() as array<string>)),
                  (acc, i) -> if(i = acc.nxt,
                                 named_struct('nxt', i + coalesce(m[i], 1),
                                              'toks', concat(acc.toks, array(substring(run, i, coalesce(m[i], 1))))),
                                 acc),
                  acc -> acc.toks)""")
    return cut.select("run", greedy.alias("tokens"))


def text_keywords(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct keywords of each distinct text (column ``item``).

    Returns item, keywords (array<string>, possibly empty), _rows (input rows of
    the text, for skew-aware joins back to the searches).
    """
    distinct = texts.groupBy("item").agg(F.count(F.lit(1)).alias("_rows"))
    runs = (distinct.withColumn("norm", nfkc_lower(F.col("item")))
            .select("item", F.posexplode_outer(F.regexp_extract_all(
                "norm", F.lit(TOKEN_PATTERN), 0)).alias("k", "run")))
    han = runs.filter(F.col("run").rlike(HAN_RUN)).select("run").distinct()
    segmented = segment_runs(han, words)
    pieces = (runs.join(segmented, "run", "left")
              .select("item", "k", F.when(F.col("tokens").isNotNull(), F.col("tokens"))
                      .when(F.col("run").isNotNull(), F.array("run")).alias("toks")))
    kw = (pieces.groupBy("item")
          .agg(F.array_sort(F.collect_list(F.struct("k", "toks"))).alias("parts"))
          .select("item", F.array_distinct(F.flatten(F.transform(
                "parts", lambda p: F.coalesce(p["toks"], F.array().cast("array<string>"))))).alias("keywords")))
    return kw.join(distinct, "item")


def segment_keywords(searches: DataFrame, words: DataFrame) -> DataFrame:
    """One row per (search, distinct keyword); a search with no keyword gives a null keyword."""
    kw = text_keywords(searches, words)
    return (keyed_lookup(searches, kw, "item", "seq")
            .select("seq", F.explode_outer("keywords").alias("keyword")))


def segment_text(text: str | None, words: frozenset, max_len: int) -> list[str] | None:
    """Per-text form of the same rules, for streams: distinct tokens in order."""
    if text is None:
        return None
    import regex
    norm = unicodedata.normalize("NFKC", text).lower()
    out, seen = [], set()
    for run in regex.findall(r"[\p{Latin}0-9]+|\p{Han}+", norm):
        if regex.fullmatch(r"\p{Han}+", run):
            i = 0
            while i < len(run):
                step = 1
                for n in range(min(max_len, len(run) - i), 1, -1):
                    if run[i:i + n] in words:
                        step = n
                        break
                tok = run[i:i + step]
                i += step
                if tok not in seen:
                    seen.add(tok)
                    out.append(tok)
        elif run not in seen:
            seen.add(run)
            out.append(run)
    return out


def keyword_segmenter(words: DataFrame, max_words: int = BROADCAST_WORDS_LIMIT):
    """A pandas UDF cutting texts into distinct keywords, for streaming jobs.

    The dictionary is a fixed reference table; it is shipped to the workers as a
    broadcast set after a size check.
    """
    n = words.count()
    if n > max_words:
        raise ValueError(f"segmentation dictionary has {n} words, more than {max_words} to broadcast")
    vocab = frozenset(r["word"] for r in words.select("word").collect())
    max_len = max((len(w) for w in vocab), default=1)
    bc = words.sparkSession.sparkContext.broadcast(vocab)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(s: pd.Series) -> pd.Series:
        vocab_ = bc.value
        return s.map(lambda t: segment_text(t, vocab_, max_len))

    return segment
