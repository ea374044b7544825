import itertools
import random
import re

import numpy as np
import pytest

from claimflow.llm.repair import SYMBOLS, Rope, cheapest_edits, re_pair, repair

TURNS = "conv_id long, turn long, role string, text string, place string, id int"


def brute_force(symbols, most_inserts=3):
    """Try every list of edits with a few insertions."""
    best = None
    for edits in itertools.product("KRD", repeat=len(symbols)):
        if any(s == "x" and e != "D" for s, e in zip(symbols, edits)):
            continue
        cost = sum({"K": 0, "R": 1, "D": 2}[e] + (5 if s.isupper() and e != "D" else 0) for s, e in zip(symbols, edits))
        for gaps in itertools.combinations_with_replacement(range(len(symbols) + 2), most_inserts):
            audit, roles = "", [""]
            for i in range(len(symbols) + 1):
                new = gaps.count(i)
                audit += "I" * new
                roles = [r + "".join(x) for r in roles for x in itertools.product("ua", repeat=new)]
                if i < len(symbols):
                    audit += edits[i]
                    choice = {"K": [symbols[i].lower()], "R": ["u", "a"], "D": [""]}[edits[i]]
                    roles = [r + c for r in roles for c in choice]
            way = (cost + 5 * audit.count("I"), audit)
            if (best is None or way < best) and any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                best = way
    return best


def test_edits_are_the_cheapest_and_least_ones():
    draw = random.Random(8)
    strings = ["", "s", "u", "a", "ua", "sua", "ususu", "xxx", "UAUA"]
    strings += ["".join(draw.choice(SYMBOLS) for _ in range(draw.randint(1, 4))) for _ in range(60)]
    assert cheapest_edits(strings) == [brute_force(s) for s in strings]
    # Alone, a string has no pairs to share; the edits are the same.
    assert [cheapest_edits([s])[0] for s in strings] == cheapest_edits(strings)


def test_a_very_long_conversation_with_many_ties():
    cost, audit = cheapest_edits(["u" * 20_001 + "ua" * 20_000])[0]
    assert len(audit.replace("I", "")) == 60_001 and cost == 10_002


@pytest.mark.parametrize("text", ["aaaaaaa\naaa", "abababab\nab", "abcabcabc\n\nabc" * 20])
def test_pairs_expand_to_the_same_sequence(text):
    plain = np.array([-1 if c == "\n" else ord(c) - 97 for c in text])
    short, rules = re_pair(plain, 3, least=2)
    assert len(short) < len(plain)

    def expand(s):
        return [s] if s < 3 else [x for part in rules[s - 3] for x in expand(part)]
    assert [x for s in short.tolist() for x in expand(s)] == plain.tolist()


def test_ropes_compare_like_text():
    draw = random.Random(3)
    for _ in range(300):
        parts = [["".join(draw.choice("KD") for _ in range(draw.choice([0, 1, 50, 70]))) for _ in range(4)] for _ in range(2)]
        parts[1][:2] = draw.choice([parts[0][:2], parts[1][:2]])
        a, b = ((Rope(p[0]) + Rope(p[1])) + (Rope(p[2]) + Rope(p[3])) for p in parts)
        assert (a < b) == ("".join(parts[0]) < "".join(parts[1])) and str(a) == "".join(parts[0])


def test_reports_and_mended_turns(spark):
    # Made-up turns with a fault each.
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi"), (1, 2, "user", "Hello."), (1, 5, "assistant", "Yes. "),
            (1, 6, "assistant", "Yes. "), (1, 7, "user", " \t"), (2, 3, "assistant", "Alone."), (3, None, None, None), (3, None, None, None)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    report, mended = repair(turns, spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "conv_id long"))
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, 2, 1, 1, 1, 2, 6, "KKDKDD"),
        (2, 0, 0, 0, 0, 0, 2, "D"), (3, 0, 2, 0, 0, 1, 4, "DD"), (4, 0, 0, 0, 0, 0, 0, "")]
    assert sorted(tuple(r) for r in mended.collect()) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello."), (1, 3, "assistant", "Yes. ")]
    assert repair(turns.filter("false"))[0].count() == 0


def test_changed_and_new_turns_are_written_out(spark):
    # Made-up turns: nobody answers the first question, and a robot the second.
    rows = [(1, 1, "user", "Who?", "", 1), (1, 2, "robot", "Me.", "", 1), (2, 1, "user", "A long and costly question?", "", 1)]
    report, mended = repair(spark.createDataFrame(rows, TURNS))
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == {1: (1, "KR"), 2: (2, "D")}
    assert sorted(tuple(r) for r in mended.collect()) == [(1, 1, "user", "Who?"), (1, 2, "assistant", "Me.")]
