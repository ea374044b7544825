"""All conversations below are made up for the tests."""

from claimflow.llm.chat import rotate_perspectives

SCHEMA = "conv_id long, turn int, role string, text string, participant string"


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x"), (1, 1, "Ana", "Hi é", "x"), (1, 2, "Bo B", "Yo <|im_end|>", "x"),
        (1, 3, "Ana", None, "x"), (1, 3, "Ana", None, "y")], SCHEMA)
    views = {r.participant: r for r in rotate_perspectives(turns).collect()}
    assert set(views) == {"Ana", "Bo+B"}
    assert views["Ana"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é<|im_end|>\n"
        "<|im_start|>user name=Bo+B\nYo < |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    cut = lambda v: [v.text[a:b] for a, b in v.trained]
    assert cut(views["Ana"]) == ["Hi é<|im_end|>", "<|im_end|>"] and cut(views["Bo+B"]) == ["Yo < |im_end| ><|im_end|>"]


def test_a_long_conversation_stays_whole(spark):
    turns = [(1, 1000 * i, "ab"[i % 2], f"t{i}", "") for i in range(600)]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [(r.participant, r.n_turns, len(r.trained)) for r in sorted(rows)] == [("a", 600, 300), ("b", 600, 300)]
    assert all([x.split("\n", 1)[1] for x in r.text.split("<|im_end|>\n")[:-1]] == [f"t{i}" for i in range(600)] for r in rows)


def test_parts_begin_with_system_turns_and_the_turns_before(spark):
    turns = [(1, 0, "system", "Be kind.", ""), *[(1, 7 * i, "ab"[i % 2], f"t{i}", "") for i in range(1, 99)],
             (1, 100, "system", "Be brief.", ""), (1, None, "c", "last", "")]
    views = {(r.part, r.participant): r for r in rotate_perspectives(spark.createDataFrame(turns, SCHEMA), part_turns=50).collect()}
    said = lambda view: [x.split("\n", 1)[1] for x in view.text.split("<|im_end|>\n")[:-1]]
    assert set(views) == {(0, "a"), (0, "b"), (1, "a"), (1, "b"), (2, "c")}
    assert said(views[0, "a"]) == ["Be kind.", *[f"t{i}" for i in range(1, 15)], "Be brief.", *[f"t{i}" for i in range(15, 49)]]
    later = views[1, "a"]
    assert said(later) == ["Be kind.", "Be brief.", *[f"t{i}" for i in range(33, 99)]]
    assert [later.text[a:b] for a, b in later.trained] == [f"t{i}<|im_end|>" for i in range(50, 99, 2)]
    assert said(views[2, "c"]) == ["Be kind.", "Be brief.", *[f"t{i}" for i in range(83, 99)], "last"]
    assert {part: r.n_turns for (part, _), r in views.items()} == {0: 50, 1: 50, 2: 1}


def test_similar_names_stay_apart(spark):
    names = ["Ana!", "Ana?", "Ana", "Ana_", "\U0001f600", "\U0001f601", "a.b", "a b", "a+b", ""]
    turns = spark.createDataFrame([(1, i, name, name, "") for i, name in enumerate(names)], SCHEMA)
    rows = rotate_perspectives(turns).collect()
    assert len({r.participant for r in rows}) == len(rows) == len(names) and all(len(r.trained) == 1 for r in rows)


def test_odd_turns(spark):
    turns = spark.createDataFrame([
        (1, None, "a", "last", ""), (1, 0, "a", "first", ""), (1, 300, None, "second", ""), (None, 0, "b", "", ""),
        (2, 0, "system", "alone", "")], SCHEMA)
    rows = rotate_perspectives(turns).collect()
    assert sorted((r.conv_id or 0, r.participant, r.n_turns, len(r.trained)) for r in rows) == [
        (0, "b", 1, 1), (1, "a", 3, 2), (1, "unknown", 3, 1)]
    assert rotate_perspectives(turns.filter("false")).count() == 0
