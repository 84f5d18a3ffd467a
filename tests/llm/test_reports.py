"""The reports over whole tables, column by column, against plain Python on rows made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeqa.llm import bpe, language, mixing, near_documents, near_vectors, repeated_lines, secret_ledger, top_k

DOCS = "doc_id long, text string, lang string, source string, n_dropped int, spans string"


def write_documents(spark, scratch, texts, langs=None):
    """A documents table with two extra columns whose names clash with result columns."""
    rows = [(3 * i + 1, t, langs[i] if langs else "en", "web", 5, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return {3 * i + 1: t for i, t in enumerate(texts)}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


# A limit of 0 rows keeps the repeated lines from being sent to every task.
@pytest.mark.parametrize("sent_rows", [None, 0])
def test_line_report(spark, scratch, monkeypatch, sent_rows):
    if sent_rows is not None:
        monkeypatch.setattr(repeated_lines, "broadcast_if_small", lambda df: df)
    rng = random.Random(5)
    pool = ["", "short", "Line number one", "\tline NUMBER one ", "ÉCOLE ÉCOLE ÉCOLE", "école école école", " line number one", "x" * 9, "x" * 10, "a common line\r"]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(80)] + [None, "", "\n", "long line " * 50_000, "A common line\n" * 3000]
    docs = write_documents(spark, scratch, texts)
    holders = defaultdict(set)
    keys = {i: [lower(line.strip(" \t\n\x0b\f\r")) for line in (t or "").split("\n")] for i, t in docs.items()}
    for i, lines in keys.items():
        for key in lines:
            holders[key].add(i)
    got = by_id(repeated_lines.line_dedup(spark, scratch))
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if len(key) < 10 or len(holders[key]) < 2 or min(holders[key]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def secret_documents():
    """Texts with invented credentials in many places and shapes."""
    rng = random.Random(6)
    pool = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "abcdefgh", "abc", "AKIA" + "Q7" * 6, "AKIA", "0f" * 16, "0f" * 15, "é", "😀", "\n", "secret=secret:"]
    return ["".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(300)] + [None, "", "", "x " * 200_000 + "token=abcdefgh", "0f" * 100_000]


def test_secret_report_and_its_ledger(spark, scratch):
    docs = write_documents(spark, scratch, secret_documents())
    ledger = f"{scratch}/ledger"
    got = by_id(secret_ledger.secret_spans(spark, scratch, ledger))
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        spans = [(m.start(), order, m.end(), kind) for order, (kind, p, group, least) in enumerate(PATTERNS) for m in p.finditer(text or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert (got[i].spans, got[i].base_sha256) == (listed, sha256(listed))
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s[3] == kind for s in spans) for kind, *_ in PATTERNS]

    # A second run scans only contents that are new, and a new version of the rules all of them.
    contents = {t or "" for t in docs.values()}
    more = spark.createDataFrame([(1, "token=abcdefgh"), (2, ""), (3, "a new text")], "doc_id long, text string")
    secret_ledger.scan_into(more, ledger)
    scans = [spark.read.parquet(path).count() for path in secret_ledger.committed(spark, ledger, secret_ledger.SCAN_PREFIX)]
    assert scans == [len(contents), len({"token=abcdefgh", "a new text"} - contents)]
    again = secret_ledger.scan_into(more, ledger, version=secret_ledger.RULES_VERSION + 1)
    assert again.count() == sum(scans) + 3


def test_token_report(spark, scratch):
    from tokenizers import Tokenizer

    docs = write_documents(spark, scratch, [None, "", "Plain words, don't  worry.\n\n", "é 日本 ½ 😀", "<|endoftext|>", "ab" * 40_000])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(bpe.encode_documents(spark, scratch))
    for i, text in docs.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[i])[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))


def test_near_document_report(spark, scratch):
    rng = random.Random(8)
    base = [f"W{rng.randrange(10**6)}" for _ in range(60)]
    texts = [" ".join(base), " ".join(base).lower() + "\n", " ".join([*base, "tail"]), " ".join(base[:30]), "one two", "One  two", "one two three", None, "", " \t"]
    docs = write_documents(spark, scratch, texts)
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    got = by_id(near_documents.near_documents(spark, scratch))
    for i in docs:
        near = [j for j in docs if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
        first = min(near, default=i)  # each group here is linked throughout
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), first, first == i)


def test_vector_reports(spark, scratch):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(330, 12)).astype(np.float32)
    vectors[200:230] = vectors[100] + rng.normal(size=(30, 12)) * 0.01
    rows = [(i, v.tolist(), i % 3, 7) for i, v in enumerate(vectors)] + [(400, None, 1, 7), (500, [math.inf] * 12, 1, 7), (600, [0.0] * 12, None, 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score int").write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: np.floor(v.astype(float) * 1024).astype(int) for i, v in enumerate(vectors)} | {600: np.zeros(12, int)}
    expected = set()
    for q in (0, 100, 200, 300, 600):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank + 1, i, -minus) for rank, (minus, i) in enumerate(best)}
    found = top_k.nearest_vectors(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = by_id(near_vectors.near_vectors(spark, scratch), "vec_id")
    assert len(got) == 333 and [got[i].n_links for i in range(330)] == (near.sum(axis=1) - 1).tolist()
    lowest = np.arange(330)
    for _ in range(330):
        lowest = np.where(near, lowest, 330).min(axis=1)
    assert [got[i].component_id for i in range(330)] == lowest.tolist() and set(lowest[200:230]) == {100}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_repeated_queries_are_asked_once(spark):
    rows = [(1, [3]), (1, [2]), (2, [5]), (3, [1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_k.top_k(vectors.where("id = 1"), vectors, 10).collect()
    assert sorted((r.rank, r.id, r.score) for r in got) == [(1, 2, 10), (2, 3, 2)]


def test_language_report(spark, scratch):
    rng = random.Random(10)
    pools = {"en": "the of and to in is that it was for on with".split(), "de": "der die und das ist nicht ein zu mit sich auf".split()}
    langs = [rng.choice(["en", "de"]) for _ in range(240)]
    texts = [" ".join(rng.choices(pools[lang], k=80)) for lang in langs] + [None, "", "12 3."]
    docs = write_documents(spark, scratch, texts, [*langs, "en", "en", "en"])
    got = by_id(language.identify_language(spark, scratch))
    right = [got[i].lang_pred == lang for i, lang in zip(docs, langs)]
    assert sum(right) == len(right)
    assert [got[i].lang_pred for i in list(docs)[-3:]] == ["und"] * 3
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in got.items())


def test_mixing_to_an_entropy_and_a_budget(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150}
    rows = [(i, "w " * 20, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def entropy(counts):
        return -sum(n / sum(counts) * math.log(n / sum(counts)) for n in counts)

    wanted = 0.9
    mixed = {r.source: r["count"] for r in mixing.mix_sources(docs, entropy=wanted, budget=40_000).groupBy("source").count().collect()}
    assert sum(mixed.values()) * 20 == pytest.approx(40_000, abs=3 * 20)  # each source ends within a document of its share
    assert entropy(mixed.values()) == pytest.approx(wanted, abs=0.01)
    # Shares are powers of the sizes with one exponent.
    exponents = [math.log(mixed[a] / mixed[b]) / math.log(sizes[a] / sizes[b]) for a, b in (("big", "mid"), ("mid", "small"))]
    assert exponents[0] == pytest.approx(exponents[1], abs=0.02)
