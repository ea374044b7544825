import random

import numpy as np
from pyspark.sql import functions as F

from claimflow.llm.quality import cut_for_top, keep_selected, parting_line, resample


def test_unlabelled_documents_are_parted_like_labelled_ones(documents, spark):
    draw = random.Random(2)
    def text(good):
        words = ["".join(draw.choices("abcde", k=draw.randint(2, 5))) for _ in range(draw.randint(30, 90))]
        return " ".join(w if good else f"{w.upper()}!!" for w in words)
    rows = [(i, text(i % 4 > 0)) for i in range(600)] + [(900, None), (901, " "), (902, "abc " * 300_000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 3)] + [(5000, 1), (None, 0), (6, None)],
                                   "doc_id long, quality int")
    docs = documents(*rows)
    found = {r.doc_id: r for r in resample(docs, labels).collect()}
    held_out = [i for i in range(600) if i % 3]
    assert np.mean([found[i].kept == (i % 4 > 0) for i in held_out]) > 0.98
    assert not found[900].kept and found[901].weight is None and len(found) == len(rows)
    kept = keep_selected(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_without_labels_all_texts_stay(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.kept) for r in resample(documents((1, "a b"), (2, None), (1, "a b")), labels).collect()} == {
        (1, True), (2, False)}
    assert resample(documents((1, "a")).filter("false"), labels).count() == 0


def test_cut_is_the_kth_largest(spark):
    values = sorted((random.Random(4).gauss(0, 1) ** 3 for _ in range(5000)), reverse=True) + [0.5] * 3000
    scored = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 4000, 8000):
        assert cut_for_top(scored, "v", k) == sorted(values, reverse=True)[k - 1]
    assert cut_for_top(scored, "v", 0) == float("inf")


def test_parting_line():
    assert 2 < parting_line(np.array([1, 2, 3, 4.0]), np.array([0, 0, 1, 1])) <= 3
