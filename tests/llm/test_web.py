"""Main text of made-up pages, and archives written, indexed and read back."""

import base64
import hashlib

from eventmart.llm.archives import read_records, write_archives
from eventmart.llm.extract import extract_text, main_text

PAGES = "page_id long, url string, html string, id string"


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="<p>no</p>";</script></head><body>
    <div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy now<article><header>Site</header><h1>Head &amp; line</h1><p>First <b>bold</b>&nbsp;text<br>goes on
    <p>Second.</p><div class="ad"><div>Ad</div></div><form><p>Mail?</p></form><p>Yes.</p></article>
    <section id="comments"><article>Nice!</article></section><aside>More</aside><footer>&copy; me</footer>"""
    assert main_text(page) == "Head & line\nFirst bold text goes on\nSecond.\nYes."
    plain = "<div><a href=1>One</a></div><div><a href=2>Two</a></div>" + "".join(f"<p>{'long text ' * 20}{i}</p>" for i in range(3))
    assert main_text(plain).split("\n")[0].startswith("long text") and main_text(plain).endswith("2")
    rows = [(1, None, None, "x"), (2, "u", "", None), (3, "u", "<p", None), (4, "u", page, None)]
    got = {r["id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1] == got[2] == "" and got[4].startswith("Head & line")
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_sidebar_teasers_and_layout_names():
    story = "<article><p>The story.</p></article>"
    assert main_text(f"<aside><article><p>Teaser</p></article><article>Other</article></aside>{story}") == "The story."
    assert main_text(f"<aside>Left open {story}") == "The story."
    assert main_text(f'<div class="content no-sidebar has-menu">{story}</div>') == "The story."
    assert main_text(f'<div class="left-sidebar">Links</div>{story}') == "The story."


def test_archives_round_trip(spark, tmp_path):
    pages = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, "same", "same", "x" * 200_000, "same", "\r\n\r\n"]
    rows = [(i, None if i == 1 else f"http://a/{i} b\n", x, None) for i, x in enumerate(pages)]
    index = write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "web"))
    listed = {r["id"]: r for r in index.collect()}
    read = {r["id"]: r for r in read_records(index).collect()}
    for i, page in enumerate(pages):
        raw = (page or "").encode()
        first = next(k for k, x in enumerate(pages) if (x or "").encode() == raw)
        assert (listed[i]["record_type"], listed[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert bytes(read[first]["payload"]) == raw
        assert listed[i]["digest"] == read[first]["digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {r["id"] for r in read_records(index.where("id in (0, 5)")).collect()} == {0, 5}
