import random
import re

import numpy as np

from claimflow.llm import near_dedup
from claimflow.llm.components import connected
from claimflow.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_match_comparing_all_pairs(documents):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefg", k=4))
    rows, passage = [], " ".join(word() for _ in range(60))
    for _ in range(25):
        base = [word() for _ in range(draw.randint(30, 200))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy) + (f" {passage}" if draw.random() < 0.2 else "")))
    rows += [(1000, "a b"), (1001, "a  b\n"), (1002, "a b c"), (1003, None), (1004, ""), (1005, " "), (1006, "x " * 300_000)]
    sets = {i: grams(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(documents(*rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == group
    for r in found:
        assert r.class_size == list(group.values()).count(r.class_id) and (r.n_links > 0) == (r.class_size > 1)
    kept = drop_near_duplicates(documents(*rows, (None, "a b")))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert kept.count() == len(set(group.values())) + 1


def test_large_family_of_edited_copies_is_one_class_with_all_links(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 60)
    draw = random.Random(2)
    base, rows = [f"w{i}" for i in range(300)], []
    for i in range(200):
        copy = list(base)
        for k in draw.sample(range(300), 4):
            copy[k] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    sets = {i: grams(t) for i, t in rows}
    links = {a: sum(a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in sets) for a in sets}
    group = {a: a for a in sets}
    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(documents(*rows)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (group[i], links[i]) for i in sets}
    assert list(group.values()).count(0) > 150


def test_common_grams_match_set_intersections():
    draw = random.Random(4)
    sets = [draw.sample(range(60), draw.randint(1, 40)) + draw.sample(range(100, 3000), 50) for _ in range(70)]
    common = near_dedup.common_grams(np.array(sum(sets, [])), np.array([len(s) for s in sets]))
    assert all(common[a, b] == len({*sets[a]} & {*sets[b]}) for a in range(70) for b in range(70) if a != b)


def test_pruning_spares_pairs_at_the_threshold():
    bounds = least_matches(0.8, 160)
    assert bounds == sorted(bounds) and all(b < 0.8 * 16 * (k + 1) for k, b in enumerate(bounds)) and bounds[-1] > 90


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {(r.id, r.component) for r in connected(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_empty_table(documents):
    assert near_duplicates(documents((1, "a")).filter("false")).count() == 0


def test_one_of_repeated_rows_stays(documents):
    text = "one two three four five six"
    kept = drop_near_duplicates(documents((1, text), (1, text), (2, text), (3, "x"), (None, text), (None, text)))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3]
