"""The language of web pages, also where nothing but the pages themselves is there to learn from.

Pages that use the function words of one language more than those of any other are its
training texts. The model learnt from them judges every page, with what the page declares
and where its address lies as further evidence.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.functions.shipping import ship_by_value
from eventmart.llm.extract import main_text
from eventmart.llm.language import SUFFIXES, host_of, identify, train
from eventmart.session import materialize

# Frequent short words by language, chosen to tell close relatives apart.
FUNCTION_WORDS = {
    "da": "af at blev den det der en er et for fra hver ikke med mere og på som til uden var",
    "de": "an auch auf das der die ein eine für hat ist mit nicht ohne sich und von war wie zu",
    "en": "a and are as because for from has is it of on that the this to was when with",
    "es": "a con cuando de del el en es este la las los muy no para pero por que se sin un una y",
    "fi": "ei en että hän ja joka kun mutta myös niin oli on ovat se tai",
    "fr": "a au avec dans de des du est et il la le les n'était ne pas pour que qui sans sur un une",
    "it": "a che con da del della di e è gli i il in la le ma non per più senza si un una",
    "ja": "の は を が に で と から ない です ます した して",
    "ko": "은 는 이 가 을 를 에 의 도 있다 있는 합니다 입니다",
    "nl": "aan dat de een en het is met naar niet ook op te van voor was wordt zijn zonder",
    "no": "av at ble den det en er et for fra hver ikke med mer og på som til uten var å",
    "pl": "a bez co dla do i jest już każdy na nie o od po się w z za że",
    "pt": "a ao as com da de do e em é mais mesmo não no o os para por que se sem um uma",
    "ru": "без был в для за и из к как когда на не о от по с что это",
    "sv": "att av den det en ett för från har inte med mer och på som till utan var är",
    "tr": "bile bir bu çok da daha de değil en gibi her için ile olan olarak ve",
    "uk": "без був в для до з за і й як коли на не о та у від що це",
    "zh": "的 了 是 在 和 有 不 我 们 們 这 這",
}
UNSPACED = ("ja", "ko", "zh")
# Written forms of Norwegian and codes that were renamed.
SAME_CODE = {"nb": "no", "nn": "no", "iw": "he", "in": "id"}
COUNTRIES = SUFFIXES | {"dk": "da", "fi": "fi", "no": "no", "se": "sv", "tr": "tr", "tw": "zh", "ua": "uk"}
LEAST_WORDS = 3


def _looked_up(table: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), key)


def declared_code(html: Column) -> Column:
    """The two-letter code that a page's html element or content-language declares; null for none and for placeholders."""
    codes = []
    for pattern in (r"(?is)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*[\"']?\s*([a-z]{2})(?=[-_\s\"'>])",
                    r"(?is)<meta\b(?=[^>]*content-language)[^>]*?\scontent\s*=\s*[\"']?\s*([a-z]{2})(?=[-_,\s\"'>])"):
        codes.append(F.nullif(F.nullif(F.lower(F.regexp_extract(html, pattern, 1)), F.lit("")), F.lit("xx")))
    code = F.coalesce(*codes)
    return F.coalesce(_looked_up(SAME_CODE, code), code)


_LETTERS = regex.compile(r"\p{L}+")
_LANGUAGES_OF = {}  # function word -> its languages
for _language, _words in FUNCTION_WORDS.items():
    for _word in _words.split() if _language not in UNSPACED else ():
        _LANGUAGES_OF.setdefault(_word, []).append(_language)
# Words that are no plain run of letters, and words of languages that put no spaces between them.
_BROKEN = {w: regex.compile(rf"(?<!\p{{L}}){regex.escape(w)}(?!\p{{L}})") for w in _LANGUAGES_OF if not _LETTERS.fullmatch(w)}
_WITHIN = {x: regex.compile("|".join(FUNCTION_WORDS[x].split())) for x in UNSPACED}
_UNSPACED_SIGN = regex.compile(f"[{''.join(sorted(set(''.join(FUNCTION_WORDS[x] for x in UNSPACED)) - {' '}))}]")


def most_used_language(text: str | None) -> str | None:
    """The language whose function words a lower-case text uses most; None below ``LEAST_WORDS`` of them or for a tie."""
    text, used = text or "", Counter()
    for word, n in Counter(_LETTERS.findall(text)).items():
        for language in _LANGUAGES_OF.get(word, ()):
            used[language] += n
    for word, pattern in _BROKEN.items():
        if word in text:
            for language in _LANGUAGES_OF[word]:
                used[language] += len(pattern.findall(text))
    if _UNSPACED_SIGN.search(text):
        for language, pattern in _WITHIN.items():
            used[language] += len(pattern.findall(text))
    (language, most), (_, second) = [*used.most_common(2), (None, 0), (None, 0)][:2]
    return language if most >= LEAST_WORDS and most > second else None


@F.pandas_udf(StringType())
def language_by_words(texts: pd.Series) -> pd.Series:
    return texts.map(most_used_language).astype(object)


@F.pandas_udf(StringType())
def _article(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_languages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, language) per page, whatever its other columns; repeated pages give repeated rows.

    Clear text decides. Where a page has no text in a known language (null, empty, numbers
    only), its declaration does, then its address; with neither, the language is null.
    """
    url, html = F.col(url_col).cast("string"), F.col(html_col).cast("string")
    country = _looked_up(COUNTRIES, F.regexp_extract(host_of(url), r"\.([a-z]+)$", 1))
    rows = pages.select(F.struct(F.col(id_col).alias("id"), declared_code(html).alias("declared"), country.alias("country")).alias("page"),
                        url.alias("url"), F.lower(_article(html)).alias("text"))
    rows = materialize(rows.withColumn("by_words", language_by_words("text")), "page-texts").withColumn("declared", F.col("page.declared"))
    model = train(rows, "page", "text", "by_words")
    found = identify(rows, model, "page", declared=F.col("declared"), address=F.col("url"))
    return found.select("id.id", F.coalesce("language", "id.declared", "id.country").alias("language"))


ship_by_value(__name__)
