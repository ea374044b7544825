import random
from collections import defaultdict
from hashlib import sha256

import pytest

from claimflow.llm import prefix_tree as trees
from claimflow.llm.radix import RadixTree

TURNS = "conv_id long, turn long, role string, text string, node string, part int"


def brute_force(conversations):
    """Every beginning as (smallest id, depth, parent's, members, children, leaves, saved words, checksum of ends)."""
    members = defaultdict(list)
    for id_, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(id_)
    rows = []
    for top, ids in members.items():
        below = [t for t in members if t[:len(top)] == top]
        leaves = [t for t in below if not any(len(u) == len(t) + 1 and u[:len(t)] == t for u in below)]
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(top))
        rows.append((ids[0], len(top), members[top[:-1]][0] if top else None, len(ids),
                     sum(len(t) == len(top) + 1 for t in below), len(leaves),
                     sum((len(members[t]) - 1) * len(t[-1][1].split()) for t in below if t), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(spark, conversations, parts=3):
    rows = [(id_, i, role, text, "x", 1) for id_, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(parts)


@pytest.fixture()
def many_ranges(spark):
    """Keep the sorted ranges apart, however small they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_beginnings_across_ranges_match_brute_force(spark, many_ranges, monkeypatch):
    monkeypatch.setattr(trees, "LISTED", 3)
    draw = random.Random(4)  # made-up turns from a few words, so that many conversations share beginnings
    conversations = {i: [(draw.choice("ua"), draw.choice(["", "a b", "c", "a b c"])) for _ in range(draw.choice([0, 1, 2, 5]))]
                     for i in range(60)}
    conversations |= {i: [("u", "same words")] * 3 for i in range(100, 140)}  # a large group of equal ones
    also = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = trees.prefix_tree(rows_of(spark, conversations), also)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(conversations)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, None, "first", None, None), (1, 0, "u", None, None, None), (1, 0, "u", None, None, None), (2, 5, "", "first", None, 1)]
    turns = spark.createDataFrame(rows, TURNS)
    got = sorted((tuple(r) for r in trees.prefix_tree(turns).collect()), key=str)
    assert got == brute_force({1: [("", "first"), ("u", ""), ("u", "")], 2: [("", "first")]})
    assert trees.prefix_tree(turns.filter("false")).count() == 0


def test_a_very_long_conversation_is_one_path(spark):
    conversations = {7: [("u", f"turn {i}") for i in range(3000)], 8: [("u", f"turn {i}") for i in range(2999)]}
    got = {r.depth: r for r in trees.prefix_tree(rows_of(spark, conversations)).collect()}
    assert len(got) == 3001 and got[0].n_leaves == 1 and got[0].saved_tokens == 2 * 2999
    assert got[2999].n_convs == 2 and got[3000].n_convs == 1 and got[3000].conv_id == 7


def test_radix_tree_keeps_strings_in_order_in_every_layout():
    draw = random.Random(2)
    for n, alphabet in ((3, 4), (40, 17), (300, 49), (3000, 256)):
        strings = {bytes(draw.randrange(alphabet) for _ in range(draw.randint(0, 4))) for _ in range(n)}
        tree = RadixTree()
        for s in draw.sample(sorted(strings), len(strings)):
            tree.insert(s, s)
        assert [node.value for node, entered in tree.walk() if entered and node.value is not None] == sorted(strings)
