"""Keyword segmentation: hand-written cases and agreement with a per-text model."""

from pyspark.sql import functions as F

from eventmart.operators import keywords, logs
from eventmart.sources.topics import read_table, read_topic


def _kw(spark, texts, words):
    t = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "seq long, item string")
    w = spark.createDataFrame([(x,) for x in words], "word string")
    out = {}
    for r in keywords.segment_keywords(t, w).collect():
        out.setdefault(texts[r["seq"]], set()).add(r["keyword"])
    return out


def test_longest_match_distinct_and_empty(spark):
    got = _kw(spark, ["华为手机白色手机", "!!!", "ＡＢＣ１２３ Red-x2", "华为手"], ["华为", "手机", "白色", "华为手机"])
    assert got["华为手机白色手机"] == {"华为手机", "白色", "手机"}
    assert got["!!!"] == {None}
    assert got["ＡＢＣ１２３ Red-x2"] == {"abc123", "red", "x2"}
    assert got["华为手"] == {"华为", "手"}


def test_case_and_width_do_not_matter(spark):
    got = _kw(spark, ["Phone4K", "ｐｈｏｎｅ４ｋ", "PHONE4k"], [])
    assert got["Phone4K"] == got["ｐｈｏｎｅ４ｋ"] == got["PHONE4k"] == {"phone4k"}


def test_agrees_with_per_text_model(spark, sf001, odd):
    for root in (sf001, odd):
        searches = logs.search_queries(logs.page_rows(logs.repaired_logs(read_topic(spark, root, "log_records"))))
        words = read_table(spark, root, "segment_words").select("word")
        vocab = frozenset(r["word"] for r in words.collect())
        max_len = max(len(w) for w in vocab)
        got = {}
        for r in keywords.text_keywords(searches, words).collect():
            got[r["item"]] = sorted(r["keywords"])
        texts = [r["item"] for r in searches.select("item").distinct().collect()]
        assert len(got) == len(texts)
        for t in texts:
            assert got[t] == sorted(keywords.segment_text(t, vocab, max_len)), t


def test_stream_segmenter_matches(spark, sf001):
    words = read_table(spark, sf001, "segment_words").select("word")
    seg = keywords.keyword_segmenter(words)
    t = spark.createDataFrame([("华为手机白色手机",), ("ｐｈｏｎｅ 4k",), (None,)], "item string")
    rows = t.select("item", seg(F.col("item")).alias("k")).collect()
    assert rows[1]["k"] == ["phone", "4k"] and rows[2]["k"] is None
