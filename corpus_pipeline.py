"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), works on all that its predecessor kept and returns
a DataFrame; its result is stored as Parquet before the next one starts, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.decontaminate import find_leaks
from eventmart.llm.jobs import SPLIT_PATTERN, vocabulary
from eventmart.llm.language import identify, train
from eventmart.llm.lines import drop_template_lines
from eventmart.llm.near_dup import near_duplicates
from eventmart.llm.tokens import encode_and_decode
from eventmart.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids`` (id); rows with a null id stay."""
    ids = ids.select("id").distinct().hint("merge").alias("gone")  # they grow with the documents
    return docs.alias("docs").join(ids, F.col("docs.doc_id") == F.col("gone.id"), "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled documents have, or holds no letter."""
    found = identify(docs, train(docs), declared=F.col("lang"), address=F.col("source"))
    return _without(docs, found.where("not accepted"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents that were nothing else."""
    left = drop_template_lines(docs).where("dropped_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also an edited one."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, vocabulary(), SPLIT_PATTERN).select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"), "tokens",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_test_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
