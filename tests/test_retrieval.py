"""Nearest-neighbour search against a NumPy brute force, and answering rules."""

import numpy as np

from lakeqa import entrypoints as ep
from lakeqa.models import extractive_client
from lakeqa.operators import approx, shelves
from lakeqa.operators.approx import approx_nearest
from lakeqa.schemas import FALLBACK_ANSWER


def brute_force(queries, entries, k):
    """Expected ``(qid, rank, eid, distance)`` rows: sequential sums, rounded ranking, id ties."""
    out = []
    for qid, qv in queries:
        scored = []
        for eid, ev in entries:
            d = 0.0
            for a, b in zip(qv, ev):
                d += (float(a) - float(b)) ** 2
            scored.append((round(d, 9), eid, d))
        scored.sort(key=lambda t: (t[0], t[1]))
        out += [(qid, i + 1, eid, d) for i, (_, eid, d) in enumerate(scored[:k])]
    return out


def test_many_queries_meet_few_copies_of_the_index(spark, monkeypatch):
    # Made-up vectors around 40 centres, more than half of them around the first and many of these equal.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8))
    of = np.where(rng.random(6_000) < 0.55, 0, rng.integers(0, 40, 6_000))
    vectors = centres[of] + rng.normal(size=(6_000, 8)) / 10
    vectors[(of == 0) & (rng.random(6_000) < 0.6)] = centres[0]
    monkeypatch.setattr(shelves, "SHELF_ROWS", 800)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, embedding array<double>").repartition(4)
    entries, queries = frame.where("id < 4000").withColumnRenamed("id", "doc_id"), frame.where("id >= 4000").withColumnRenamed("id", "question_id")
    sent = []
    search = approx.search_shelves
    monkeypatch.setattr(approx, "search_shelves", lambda q, e, plan, k: sent.append(plan) or search(q, e, plan, k))
    got = {}
    for r in approx_nearest(queries, entries, k=4, scan_queries=100).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.doc_id, r.distance))
    exact = ((vectors[4000:, None] - vectors[None, :4000]) ** 2).sum(axis=2)
    assert len(got) == 2000 and all([rank for rank, *_ in sorted(rows)] == [1, 2, 3, 4] for rows in got.values())
    assert all(abs(exact[q - 4000, e] - d) < 1e-9 for q, rows in got.items() for _, e, d in rows)
    hits = sum(d <= np.sort(exact[q - 4000])[3] + 1e-9 for q, rows in got.items() for *_, d in rows)
    assert hits >= 0.95 * 4 * 2000
    visits = sum(plan.entry_parts[plan.visits(vectors[4000:])[1]].sum() for plan in sent)
    assert max(sent[0].entry_parts) > 1 and visits < 6 * 2000


def test_answer_statuses(spark, sf001):
    answers = {r.question_id: r for r in ep.answer_questions(spark, sf001).collect()}
    questions = spark.read.parquet(f"{sf001}/questions.parquet")
    assert len(answers) == questions.count()
    vectors = {r.question_id: len(r.embedding) for r in spark.read.parquet(f"{sf001}/question_vectors.parquet").collect()}
    for q in questions.collect():
        a = answers[q.question_id]
        if q.question is None:
            assert a.status == "invalid" and a.answer is None
        elif vectors.get(q.question_id) != 64:
            assert a.status == "error" and a.answer == FALLBACK_ANSWER
        else:
            assert a.status == "ok" and a.answer.startswith("Total sales for category")


def test_prompt_context_in_rank_order(spark, sf001):
    prompts = ep.question_prompts(spark, sf001)
    near = ep.nearest_entries(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in ep.load_saved_index(spark, sf001).collect()}
    expected = {}
    for r in sorted(near, key=lambda r: r.rank):
        expected.setdefault(r.question_id, []).append(texts[r.doc_id])
    for p in prompts.collect():
        assert p.context == "\n\n".join(expected[p.question_id])
        assert p.context in p.prompt
