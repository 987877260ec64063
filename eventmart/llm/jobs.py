"""Ready-made jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.archives import read_records, write_archives
from eventmart.llm.decontaminate import find_leaks
from eventmart.llm.extract import extract_text
from eventmart.llm.language import identify, train
from eventmart.llm.licenses import find_licenses, known_licenses
from eventmart.llm.lines import drop_template_lines
from eventmart.llm.near_dup import near_duplicates
from eventmart.llm.page_language import page_languages
from eventmart.llm.secret_scan import find_secrets
from eventmart.llm.substrings import remove_repeats
from eventmart.llm.tokens import encode_and_decode, read_ranks
from eventmart.llm.vector_codes import encode_vectors, train_codebooks
from eventmart.llm.vectors import near_vectors
from eventmart.operators.joins import broadcast_if_small
from eventmart.session import materialize, new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies (two-word shingles, similarity 0.8) and whether it stays."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80).selectExpr(
        "id as doc_id", "n_shingles", "component as component_id", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after passages of 13 or more words that an earlier document holds are cut, as digests."""
    return remove_repeats(_table(spark, folder, "documents"), window=13).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the alignment score and the words that match."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back through their index, and list what each record holds."""
    index = write_archives(_table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    read = read_records(index).select(F.col("id").alias("holder"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                                      F.col("digest").alias("payload_digest"))
    held = index.select(F.col("id").alias("page_id"), F.coalesce("refers_to", "id").alias("holder"), "record_type", "refers_to")
    return held.join(read, "holder").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# Splits texts before byte pairs merge: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    return encode_and_decode(_table(spark, folder, "documents"), vocabulary(), SPLIT_PATTERN).select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links at cosine 0.9 or more, its group and whether it stays."""
    return near_vectors(_table(spark, folder, "embeddings"), least=0.9).selectExpr(
        "id as vec_id", "n_links", "component as component_id", "kept")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    return drop_template_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are or name."""
    known = F.broadcast(known_licenses(spark))  # a few thousand digests of fixed texts, whatever the documents
    return find_licenses(_table(spark, folder, "documents"), known).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = _table(spark, folder, "documents")
    return identify(docs, train(docs), declared=F.col("lang"), address=F.col("source")).withColumnRenamed("id", "doc_id")


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every crawled page."""
    return page_languages(_table(spark, folder, "web_pages")).toDF("page_id", "lang")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every sound embedding, its error, its label's summed error and a digest of the trained entries."""
    vectors = _table(spark, folder, "embeddings")
    books = train_codebooks(vectors, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(encode_vectors(vectors, books).withColumn("label", F.struct("label")), "vector-codes")  # null labels are equal
    labels = broadcast_if_small(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    return codes.join(labels, "label").select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


# The rules whose spans have a digest of their own.
BASE_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by kind, a digest of the most common kinds' spans, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
