"""The main text of web pages, by the distribution of text over lines.

Markup turns into lines, one per block element, without the parts that no article needs
(menus, headers, footers, sidebars, notices, adverts, forms, scripts, comments). Text
lengths are summed over a window sliding along the lines; the article lies between a
surge of the sum and its next dive. Where a page marks its article, lines outside it
count as empty, so the surge is the article's first line and the dive follows its last.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value

WINDOW_LINES = 3
SURGE_CHARS = 120

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg"}
_ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_SPACES = {"br", "td", "th"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_ARTICLE = {"article", "main"}
# Words in class, id and role names of page parts beside the article.
_PARTS = {"ad", "ads", "advert", "advertisement", "advertisements", "adverts", "alert", "alertdialog", "banner",
          "breadcrumb", "breadcrumbs", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
          "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
          "popup", "promo", "promotion", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
_COMMENT = {"comment", "comments", "disqus", "replies", "respond"}
# Names such as no-sidebar or has-menu tell how the page is laid out.
_LAYOUT = {"no", "has", "with", "without"}
_SITE = {"site", "page", "top", "global", "header"}


def _part_names(attributes: str) -> set[str]:
    found = set()
    for groups in _NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = set(re.split(r"[-_]+", name))
            if words & _LAYOUT:
                continue
            found |= words & (_PARTS | _COMMENT)
            if "header" in words and words <= _SITE:
                found.add("header")
    return found


def _ends(page: str, at: int, name: str, depth: int) -> bool:
    """Whether the ``depth`` elements ``name`` that are open at ``at`` are closed later."""
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])", page[at:], re.I):
        depth += -1 if tag[1] else 1
        if not depth:
            return True
    return False


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines: text, characters in links, and whether an article or main element holds it."""
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    links = article = in_link = skip_depth = 0
    skipped, whole = "", False
    at = 0

    def close() -> None:
        nonlocal links
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                lines.append((line, links, article > 0))
            text.clear()
        links = 0

    while True:
        found = _MARKUP.search(page, at)
        piece = page[at: found.start() if found else len(page)]
        if piece and not skipped:
            text.append(piece)
            links += len(piece) * (in_link > 0)
        if not found:
            break
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if name in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        if skipped:
            if name == skipped:
                skip_depth += -1 if closing else 1
                if not skip_depth:
                    skipped = ""
                continue
            # An article ends a part left open, such as an advert without its end tag; a teaser in a sidebar doesn't.
            if closing or name not in _ARTICLE or whole:
                continue
            if skipped in _ASIDE and _ends(page, at, skipped, skip_depth):
                whole = True
                continue
            skipped = ""
        if not closing and name not in _VOID and name not in ("html", "body"):
            parts = _part_names(attributes) if "=" in attributes else set()
            if name in _ASIDE or (parts and (name not in _ARTICLE or parts & _COMMENT)):
                close()
                skipped, skip_depth, whole = name, 1, bool(parts & _COMMENT)
                continue
        if name in _BLOCKS:
            close()
        elif name in _SPACES:
            text.append(" ")
        if name in _ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        elif name == "a":
            in_link = 0 if closing else 1
    close()
    return lines


def main_text(page: str | None) -> str:
    """The article's lines in page order, one per block."""
    lines = page_lines(page or "")
    marked = any(inside for _, _, inside in lines)
    lengths = np.array([(len(t) if inside else 0) if marked else max(0, len(t) - 2 * linked) for t, linked, inside in lines])
    if not lengths.any():
        return ""
    reach = np.convolve(lengths, np.ones(WINDOW_LINES), "full")[WINDOW_LINES - 1:]  # of the lines from each on
    least = 1 if marked else min(SURGE_CHARS, reach.max())
    kept, inside = [], False
    for (line, _, _), length, ahead in zip(lines, lengths, reach):
        # In from the surge on; out once the text has run dry.
        inside = ahead > 0 if inside else ahead >= least and length > 0
        if inside and (length > 0 or not marked):
            kept.append(line)
    return "\n".join(kept)


def _extract(batches):
    for batch in batches:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, url, text) per page. Pages that are null, empty or without an article have an empty text."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(_extract, "id long, url string, text string")


ship_by_value(__name__)
