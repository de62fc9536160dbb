"""Main text of pages with tables, captions, stray quotes and unclosed tags, and of whole tables of pages."""

import time

import pytest

from chainlens.llm.main_text import extract, main_text

STORY = [f"Paragraph {i} of the story goes on, with clauses, for a good while; it ends here, at last." for i in range(4)]
BODY = "".join(f"<p>{t}</p>" for t in STORY)


@pytest.mark.parametrize("holder", ["article", "div"])
def test_tables_and_captions_stay_in_their_place(holder):
    table = "<table><tr><th>Year<th>Sales<tr><td>1999<td><b>12</b></table>"
    page = f"<body><nav>Menu</nav><{holder}>{BODY}{table}<figure><img src=a.png><figcaption>A chart</figcaption></figure></{holder}>"
    assert main_text(page) == "\n".join([*STORY, "Year", "Sales", "1999", "12", "A chart"])


def test_cells_that_lay_out_a_page_are_judged_apart_from_what_surrounds_them():
    page = f"<div><a>Home</a></div><div><a>Shop</a></div><div><a>Help</a></div><table><tr><td>{BODY}</td></tr></table>"
    assert main_text(page) == "\n".join(STORY)


def test_header_of_an_article_goes_with_its_headline():
    assert main_text(f"<article><header><h1>Title</h1></header>{BODY}</article>") == "\n".join(STORY)


def test_quotes_delimit_values_only():
    assert main_text(f"<article><p title=it's>One, here.</p>{BODY}<p title='a > b'>Two, there.</p>") == "\n".join(["One, here.", *STORY, "Two, there."])


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<script ", "</ ", "<b>", "<p a=\"", "<a b='"])
def test_time_follows_the_length_of_malformed_pages(piece):
    start = time.monotonic()
    main_text(BODY + piece * 60_000)
    assert time.monotonic() - start < 10


def test_tables_of_pages(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, "a", f"<p>{STORY[0]}", "old", "old"), (1, "a", f"<p>{STORY[0]}", "old", "old"), (None, None, None, None, None), (2, "b", "", "", "")]
    pages = spark.createDataFrame(rows, schema)
    got = extract(pages, keep=["page_id", "url"])
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = sorted(map(tuple, got.collect()), key=str)
    assert found == sorted([(1, "a", STORY[0], len(STORY[0]))] * 2 + [(None, None, "", 0), (2, "b", "", 0)], key=str)
    assert extract(pages.limit(0), keep=["page_id", "url"]).count() == 0
