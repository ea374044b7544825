from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow.llm.mixing import curriculum, due, mix


def filled(sizes, weights, budget=1.5):
    """Share the budget by weight; cap, and share the excess again until no source is above twice its size."""
    target, left = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    rising = set(sizes)
    while left > 1e-9 and rising:
        total = sum(weights[s] for s in rising)
        share = {s: left * weights[s] / total for s in rising}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                rising.discard(s)
    return target


def test_targets_and_taken_words(documents):
    docs = documents(*[(i, "w " * (1 + i % 7), "abcd"[i % 4] if i % 9 else None) for i in range(900)])
    rows = mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == 1 + r.doc_id % 7 and r.taken <= 2 * r.size and len(r.positions) * r.size == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    names = sorted(s for s in sizes if s) + [None]
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 7 for s in sizes)
    assert sorted(map(tuple, mix(docs).select("doc_id", "taken").collect())) == sorted((r.doc_id, r.taken) for r in rows)


def test_moments_invert_the_integrated_schedule(spark):
    moments = spark.range(1).select(*[due(F.lit(d), F.lit(a), F.lit(b)) for d, a, b in (
        (0.25, 1.0, 1.0), (0.5, 1.5, 0.5), (1.0, 0.5, 1.5), (0.0, 0.0001, 2.0))]).first()
    assert moments[0] == pytest.approx(0.25) and moments[2] == pytest.approx(1) and moments[3] == 0
    assert 1.5 * moments[1] - 0.5 * moments[1] ** 2 == pytest.approx(0.5)


def test_curriculum_repeats_rows_as_they_are(documents):
    docs = documents((1, "a b c", "x"), (2, "d", "y"), (3, None, "z"))
    rows = curriculum(docs)
    assert rows.columns == docs.columns
    assert sorted(r.doc_id for r in rows.collect() if r.text) == sorted(
        i for r in mix(docs).collect() for i in [r.doc_id] * len(r.positions) if r.size)


def test_repeated_and_null_ids_keep_places_of_their_own(documents):
    docs = documents(*[(None, f"word {i}") for i in range(20)], *[(7, "same words") for _ in range(10)], *[(8, f"other {i}") for i in range(5)])
    counts = {r.text: r["count"] for r in curriculum(docs).groupBy("text").count().collect()}
    taken = sum(len(r.positions) for r in mix(docs).collect())
    assert 35 <= taken <= 70 and abs(sum(counts.values()) - taken) <= 1
    assert max(n for text, n in counts.items() if text != "same words") <= 2 and counts["same words"] <= 20


def test_texts_without_words_and_empty_table(documents):
    docs = documents((1, None, "x"), (2, " \n", "x"), (3, "", None))
    assert {(r["size"], r.taken, r.target) for r in mix(docs).collect()} == {(0, 0, 0.0)}
    assert mix(docs.filter("false")).count() == 0
