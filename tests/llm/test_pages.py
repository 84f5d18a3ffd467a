"""Main text of page layouts made up for these tests."""

import re
import time

import pytest
from pyspark.sql import functions as F

from lakeqa.llm.main_text import fit_node_model, main_text, tree_tables
from lakeqa.llm.page_nodes import parse_page

STORY = [f"{i}. " + " ".join(f"The council met on day {i} and spoke of road {j} at length." for j in range(6)) for i in range(6)]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in STORY)
MENU = "<div class='menu'><ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8)) + "</ul></div>"
FOOTER = "<footer>Imprint and contact</footer>"
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Report number {i}</a></li>" for i in range(5)) + "</ul>"

PAGES = {
    "links in the article": f"<body>{MENU}<article>{PARAGRAPHS}{LINKS}</article>{FOOTER}</body>",
    "paragraphs in the body": f"<body>{MENU}{PARAGRAPHS}{FOOTER}</body>",
    "table cell": f"<body>{MENU}<table><tr><td>{PARAGRAPHS}</td></tr></table>{FOOTER}</body>",
    "top-story": f"<body>{MENU}<div class='top-story'>{PARAGRAPHS}</div>{FOOTER}</body>",
    "share-your-story": f"<body>{MENU}<div class='share-your-story'>{PARAGRAPHS}</div>{FOOTER}</body>",
    "stray quotes": f"<body>{MENU}<article><a href=\"x\"\">{PARAGRAPHS}<img alt=it's></article>{FOOTER}</body>",
    "no markup": "\n".join(STORY),
}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return tree_tables(fit_node_model(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")))


def test_ordinary_layouts_keep_their_text(spark, tables):
    rows = spark.createDataFrame(list(PAGES.items()), "name string, html string").select("name", main_text(F.col("html"), tables).alias("text"))
    for row in rows.collect():
        assert all(t in row.text for t in STORY), row.name
        assert "Section" not in row.text and "Imprint" not in row.text and "<" not in row.text, row.name


def test_pages_of_the_corpus_give_their_article(spark, tables, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html", main_text(F.col("html"), tables).alias("text")).collect()
    known = [(r.text, re.findall(r"<article\b.*?</article>", r.html or "", re.S)) for r in pages]
    known = [(text, found[0]) for text, found in known if len(found) == 1]
    assert len(known) > 50
    assert all(text == "\n".join(parse_page(article)[1]) for text, article in known)


def test_long_broken_pages_take_little_time():
    for piece in ("<a x=\"", "<a '", "<p class='", "<!", "<a b=\"'"):
        start = time.process_time()
        parse_page(piece * (1_000_000 // len(piece)) + "text")
        assert time.process_time() - start < 5
