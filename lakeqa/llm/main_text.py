"""The main text of web pages, by gradient-boosted trees over the nodes of each page.

Pages carry no labels, so the trees learn from pages laid out anew: text of a bounded
sample of the corpus is put into varied layouts whose articles, menus, adverts, comments
and so on are known. Each node of a real page then gets log-odds of being main text, and
the likeliest consistent choice is taken: whatever lies in a dropped node is dropped too.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.llm.page_nodes import node_features, parse_page

#: Start tags around the parts of a page, as sites commonly write them.
ARTICLE = ["article", "main", "article class='post'", "div class='post-content'", "div id='content'", "section class='entry'", "div class='story-body'", "div class='col-8'", "div", "div class='top-story'", "div class='share-your-story'", "div class='main-content with-sidebar'"]
AROUND = ["div class='container'", "div id='wrapper'", "div", "div class='page'", "body"]
MENUS = ["nav", "div class='menu'", "div id='navigation'", "header", "ul class='nav'", "div class='breadcrumbs'", "div id='top-bar'"]
SHORT = ["div class='ad'", "div class='cookie-notice'", "div class='alert'", "aside class='promo'", "div class='sponsored'", "form", "div class='newsletter'", "div class='share'", "header class='site-header'", "div id='gdpr-banner'"]
BESIDE = ["aside", "div class='sidebar'", "div id='secondary'", "div class='related'", "div class='widget'"]
REPLIES = ["section id='comments'", "div class='comments'", "ol class='commentlist'", "div class='comment-list'", "div id='disqus_thread'"]
FOOTERS = ["footer", "div id='footer'", "div class='copyright'", "div class='site-footer'"]
#: Names that say nothing, so that the trees also learn from links, lengths and siblings.
NAMELESS = ["div class='c17'", "div", "section class='block'"]
#: Marks of invented pages: the nearest one around or on an element tells what it is.
KEPT, GONE = "kept", "gone"


def laid_out(texts: list[str], rng: random.Random) -> str:
    """A page made of ``texts``, in which the main text and everything else are marked."""
    long = [t for t in texts if len(t) > 60] or ["A longer sentence stands in for the text of this page, which has none."]
    words = " ".join(texts).split() or ["word"]

    def put(tag: str, inner: str, mark: str = "") -> str:
        return f"<{tag}{' itemprop=' + mark if mark else ''}>{inner}</{tag.split()[0]}>"

    def few(n: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(1, n)))

    def furniture(tags: list[str]) -> str:
        return rng.choice(tags if rng.random() < 0.85 else NAMELESS)

    def menu(n: int) -> str:
        return put("ul", "".join(put("li", f"<a href='/'>{few(3)}</a>") for _ in range(rng.randint(2, n))))

    def paragraph() -> str:
        text = rng.choice(long) if rng.random() < 0.8 else few(8)
        return f"{text} <a href='/'>{few(4)}</a> {few(9)}" if rng.random() < 0.15 else text

    def paragraphs(n: int, least: int = 1) -> str:
        return "".join(put("p", paragraph()) for _ in range(rng.randint(least, n)))

    def article() -> str:
        inner = put(rng.choice(["h1", "h2"]), few(9)) + paragraphs(12)
        if rng.random() < 0.4:
            inner += put("h2", few(6)) + put("ul", "".join(put("li", few(15)) for _ in range(4))) + put("blockquote", few(30)) + paragraphs(4)
        if rng.random() < 0.3:
            inner += put(rng.choice(SHORT), few(12), GONE) + paragraphs(3)
        if rng.random() < 0.3:
            inner += menu(8) + paragraphs(4)
        if rng.random() < 0.2:
            inner += put("table", "".join(put("tr", put("td", few(4)) + put("td", few(12))) for _ in range(rng.randint(1, 6)))) + paragraphs(2)
        return inner

    kind = rng.random()
    if kind < 0.7:
        main = [put(rng.choice(ARTICLE), article(), KEPT)]
    elif kind < 0.8:  # text in the cells of a table
        main = [put("table", put("tr", put("td", rng.choice([paragraphs(8, 2), "<br><br>".join(paragraph() for _ in range(5))]))), KEPT)]
    elif kind < 0.9:  # paragraphs beside the furniture, without an element of their own
        main = [put("p", paragraph(), KEPT) for _ in range(rng.randint(2, 9))]
    else:
        main = [" ".join(paragraph() for _ in range(rng.randint(1, 4)))]  # bare text: the page's own
    page = [put(furniture(MENUS), menu(10), GONE)]
    page += [put(rng.choice(SHORT), few(25), GONE) for _ in range(rng.randint(0, 3))]
    page += main
    if rng.random() < 0.5:
        page.insert(rng.randint(0, 1) * len(page), put(furniture(BESIDE), put("h3", few(3)) + (menu(8) if rng.random() < 0.6 else paragraphs(2)), GONE))
    if rng.random() < 0.5:
        page.append(put(rng.choice(REPLIES), "".join(put(rng.choice(["div", "li", "article"]), put("p", rng.choice(long))) for _ in range(rng.randint(1, 8))), GONE))
    page.append(put(furniture(FOOTERS), few(20), GONE))
    return put(rng.choice(AROUND), "".join(page), KEPT if kind >= 0.9 else "")


def labelled_nodes(html: str) -> list[tuple[list[float], float]]:
    """Features and label of every node that owns text: 1 for main text, else 0."""
    nodes, _ = parse_page(html)
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes):
        inside[i] = KEPT in node.words or (GONE not in node.words and node.parent >= 0 and inside[node.parent])
        node.words -= {KEPT, GONE}
    return [(x, float(y)) for x, y, node in zip(node_features(nodes), inside, nodes) if node.blocks]


def fit_node_model(pages: DataFrame, sample_pages: int = 300, layouts: int = 4) -> GBTClassificationModel:
    """Trees fitted on ``layouts`` layouts of each of ``sample_pages`` pages, chosen by a hash of the html.

    Only the sample is bounded: it takes text from the first 20,000 characters of each page.
    """

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                texts = parse_page(html[:20_000])[1]
                for i in range(layouts):
                    rows += labelled_nodes(laid_out(texts, random.Random(f"{i}{len(html)}{html[-200:]}")))
            yield pd.DataFrame(rows, columns=["x", "label"])

    chosen = pages.where("html is not null").select("html", F.xxhash64("html").alias("h")).orderBy("h").limit(sample_pages)
    nodes = chosen.select("html").mapInPandas(lay_out, "x array<double>, label double")
    spare = pages.sparkSession.createDataFrame([(x, y) for i in range(30) for x, y in labelled_nodes(laid_out([], random.Random(i)))], "x array<double>, label double")
    rows = nodes.union(spare).select(array_to_vector("x").alias("features"), "label").cache()
    try:
        return GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(rows)
    finally:
        rows.unpersist()


def tree_tables(model: GBTClassificationModel) -> list[np.ndarray]:
    """Each tree as rows ``feature, threshold, left, right, value``; leaves point to themselves."""
    tables = []
    for tree, weight in zip(model.trees, model.treeWeights):
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([0, 0.0, at, at, weight * node.prediction()])
            if node.subtreeDepth() > 0:
                rows[at][:2] = node.split().featureIndex(), node.split().threshold()
                rows[at][2], rows[at][3] = add(node.leftChild()), add(node.rightChild())
            return at

        add(tree._call_java("rootNode"))
        tables.append(np.array(rows))
    return tables


def log_odds(features: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    total, row = np.zeros(len(features)), np.arange(len(features))
    for table in tables:
        at = np.zeros(len(features), int)
        while True:
            left = features[row, table[at, 0].astype(int)] <= table[at, 1]
            after = np.where(left, table[at, 2], table[at, 3]).astype(int)
            if (after == at).all():
                break
            at = after
        total += table[at, 4]
    return 2 * total


def consistent_choice(parents: list[int], scores: list[float]) -> list[bool]:
    """The likeliest set of kept nodes in which no node is kept under a dropped one.

    A kept node gains its score and the better of both choices for each child; dropping it
    drops all below, at the cost of their scores. Parents come before children.
    """
    keep, drop = list(scores), [-s for s in scores]
    for i in range(len(scores) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [True] * len(scores)
    for i in range(1, len(scores)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def main_text(html: Column, tables: list[np.ndarray]) -> Column:
    """The main text of a whole page, its blocks in page order joined by a line break; empty if none."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(pages), 500):
            parsed = [parse_page(page or "") for page in pages[at : at + 500]]
            scores = log_odds(np.array([x for nodes, _ in parsed for x in node_features(nodes)]), tables)
            first = 0
            for nodes, blocks in parsed:
                own = [s if n.blocks else 0.0 for s, n in zip(scores[first : first + len(nodes)].tolist(), nodes)]
                first += len(nodes)
                if len(nodes) == 1:
                    own = [1.0]  # no markup: all of it is text
                kept = consistent_choice([n.parent for n in nodes], own)
                own_kept = [b for n, k, s in zip(nodes, kept, own) if k and s > 0 for b in n.blocks]
                out.append("\n".join(blocks[b] for b in sorted(own_kept)))
        return pd.Series(out, dtype=object)

    return extract(html)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    text = main_text(F.col("html"), tree_tables(fit_node_model(pages)))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
