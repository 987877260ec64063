"""Languages of made-up pages, of which none but the text itself tells the truth."""

from eventmart.llm.page_language import most_used_language, page_languages

TEXTS = {
    "en": "The old bridge is closed because of the rain, and the children walk to school with friends from the village.",
    "de": "Die alte Brücke ist wegen des Regens gesperrt, und die Kinder gehen mit Freunden aus dem Dorf zu Fuß in die Schule.",
    "da": "Den gamle bro er lukket på grund af regnen, og børnene går til skole med venner fra landsbyen uden at klage.",
    "no": "Den gamle brua er stengt på grunn av regnet, og barna går til skolen med venner fra bygda uten å klage.",
    "uk": "Старий міст закритий через дощ, і діти йдуть до школи з друзями із села, що не є далеко.",
}


def page(text, attributes="", head=""):
    return f"<html{attributes}><head>{head}</head><body><nav><a href=/>Home</a></nav><p>{text}</p></body></html>"


def test_text_decides_then_declaration_then_address(spark):
    rows = [(i * 10 + n, f"https://a{i}{n}.org/en/", page(text, ' lang="en"'), language)
            for i, (language, text) in enumerate(TEXTS.items()) for n in range(5)]
    rows += [(100, "https://b.org/", page(TEXTS["uk"].upper(), ' lang="en"'), "uk"),
             (101, "https://B.DK:80/de/", page("12 345", ' xml:lang=" NB-no"'), "no"),
             (102, "https://c.org", page("12", head='<meta http-equiv="content-language" content="sv">'), "sv"),
             (103, "https://C.DK:80/de/", page("12 345", ' lang="{{locale}}"'), "da"),
             (104, "https://d.org/", page("", ' lang="xx-default"'), None), (105, None, None, None), (106, "https://e.se", "", "sv")]
    rows += [rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    found = sorted((r["id"], r["language"] or "") for r in page_languages(pages).collect())
    assert found == sorted((i, language or "") for i, _, _, language in rows)


def test_no_pages(spark):
    assert page_languages(spark.createDataFrame([], "page_id long, url string, html string, id long, text string")).count() == 0


def test_function_words_are_counted_whole():
    assert most_used_language("the cat is on the mat") == "en"
    assert most_used_language("theory island onto") is None
    assert most_used_language("n'était n'était n'était") == "fr"
    assert most_used_language("今日は天気がいいです。") == "ja"
    assert most_used_language("de de de") is None  # as frequent in several languages
    assert most_used_language(None) is None
