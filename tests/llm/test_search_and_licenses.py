"""Licence scans, ranked search and hard negatives against plain Python on rows made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from lakeqa.llm import hard_negatives, ranked_search
from lakeqa.llm.license_texts import PHRASES
from lakeqa.llm.licenses import TEMPLATES, Template, document_licenses, license_places

DOCS = "doc_id long, text string, n_words int, places string"


def terms(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def license_documents():
    rng = random.Random(4)
    pool = "gnu general public license mit apache cc by é ß with under the 4 0 nc".split()
    texts = [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "  \n", "MIT\nLicense, mit license-MIT LICENSE", "GNU General Public; License", "gnu general public licenses", "İMIT license"]
    texts += ["word " * 30_000 + "CC BY-NC 4.0", "x\n".join(["Licensed under CC BY-NC 4.0."] * 40)]
    return texts


def test_licence_phrases_equal_plain_python(spark, scratch):
    texts = license_documents()
    spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = terms(text)
        places = [(at, label) for label, phrase in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        row, starts = got[i], [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1


def test_notices_are_every_block_above_the_share(spark):
    # A notice with some words changed, and templates of a few random words.
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(30)]
    templates = tuple(Template(f"t{i}", " ".join(rng.sample(pool, 3 + i)), 70) for i in range(10))
    texts = [" ".join(rng.choices(pool, k=rng.randrange(120))) for _ in range(60)]
    got = license_places(spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS), templates).collect()
    for row in got:
        words, expected = texts[row.doc_id].split(), set()
        for t in templates:
            wanted = set(t.text.split())
            step = 1 << (len(wanted) - 1).bit_length()
            for start in range(0, len(words), step):
                common = len(wanted & set(words[start : start + 2 * step]))
                if 100 * common >= t.share * len(wanted):
                    expected.add((t.label, start, common / len(wanted)))
        assert {(p.label, p.start, p.share) for p in row.places} == expected
    mit = next(t.text for t in TEMPLATES if t.label == "mit" and not t.phrase).replace("charge", "cost").replace("Software", "Program")
    found = license_places(spark.createDataFrame([(1, "Some words before. " * 9 + mit, 0, "")], DOCS)).first()
    assert {p.label for p in found.places} == {"mit"}
    assert license_places(spark.createDataFrame([], DOCS)).count() == 0


def ranked_in_python(items, docs, k=10):
    found = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n, total = sum(size > 0 for *_, size in found), sum(size for *_, size in found)
    holding = Counter(t for _, times, _ in found for t in times)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, times, size in found:
            m = 100 - 75 + (75 * size * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * times[t]) // (1000 * times[t] + 8 * m)) for t in terms(text) if times[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("item_terms,cells", [(50_000, 2_000_000), (40, 300)])
def test_ranked_search_equals_plain_python(spark, monkeypatch, item_terms, cells):
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", item_terms)
    monkeypatch.setattr(ranked_search, "BUCKET_CELLS", cells)
    rng = random.Random(5)
    pool = [f"t{i}" for i in range(80)] + ["É", "a-b", "Z"]
    docs = [(i, " ".join(pool[int(83 * rng.random() ** 3)] for _ in range(1 + int(400 * rng.random() ** 4)))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(20)] + [(2000, None), (2001, ""), (2002, " - "), (None, "t1 t2"), (2003, "t3 " * 50_000)]
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(30)] + [(40, None), (41, ""), (42, "unknown"), (43, "t1 t1 t1"), (43, "t1 t1 t1")]
    got = ranked_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == ranked_in_python(items[:-1], docs)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), empty).count() == 0


def negatives_in_python(rows):
    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))

    out = []
    for anchor, label, vector in rows:
        if anchor % 100:
            continue
        scored = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            out += [(anchor, positive, rank + 1, i, -minus, s) for rank, (i, s) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [8_192, 150])
def test_hard_negatives_equal_plain_python(spark, scratch, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), [rng.gauss(0.1, 0.3) for _ in range(6)]) for i in range(0, 1000, 2)]
    rows += [(i, rows[0][1], rows[0][2]) for i in range(2001, 2040)]  # equal vectors: ties by id
    rows += [(3000, 1, [0.0] * 6), (3100, 1, [0.5] * 3), (3101, 2, [0.4] * 3), (3102, 1, [0.4] * 3), (3200, 7, [0.1] * 6)]
    odd = [(4000, None, [0.1] * 6), (4100, 1, None), (4200, 1, [math.nan] * 6), (4300, 2, [None] * 6), (4400, 1, [])]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:5]], "vec_id long, label int, embedding array<float>, rank int")
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    stored = [r for r in spark.read.parquet(f"{scratch}/embeddings.parquet").where("vec_id < 4000").distinct().collect()]
    whole = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]) for r in stored]
    got = hard_negatives.mined_negatives(spark, scratch)
    assert sorted(tuple(r) for r in got.collect()) == negatives_in_python(whole)


def test_reading_stops_before_the_end_of_the_lists(spark):
    import numpy as np

    vectors = np.random.default_rng(1).integers(-100, 100, (4000, 3))
    lists = hard_negatives.SortedLists(vectors)
    anchor = np.array([90, -80, 70])
    rows, scores = lists.search(anchor, np.ones(4000, bool), lambda threshold, seen: threshold < hard_negatives.kth_best(seen, 5))
    assert len(rows) < 2000 and sorted(scores)[-5:] == sorted(vectors @ anchor)[-5:]
