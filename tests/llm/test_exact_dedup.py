import hashlib

from claimflow.llm.exact_dedup import drop_duplicates, exact_duplicates

LONG = "word " * 50_000


def test_largest_id_stays_and_near_misses_are_apart(documents):
    docs = documents((1, "a b"), (5, "a b"), (3, "a b"), (2, "a c"), (4, None), (6, ""), (7, "A b"),
                     (8, LONG + "x"), (9, LONG + "y"), (10, LONG + "x"), (11, " a b"))
    rows = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {
        1: (5, 3, False), 3: (5, 3, False), 5: (5, 3, True), 2: (2, 1, True), 4: (6, 2, False), 6: (6, 2, True),
        7: (7, 1, True), 8: (10, 2, False), 10: (10, 2, True), 9: (9, 1, True), 11: (11, 1, True)}
    assert rows[4].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_repeated_rows_and_null_ids(documents):
    docs = documents((1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "d"))
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert rows == {(1, 1, 2, True), (1, 1, 1, True), (None, None, 1, True), (None, 2, 2, False), (2, 2, 2, True)}


def test_dropping_keeps_one_whole_row_of_each_text(documents):
    docs = documents((1, "a"), (1, "a"), (4, "a"), (4, "a"), (2, "b"), (3, None), (5, ""))
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "b"), (4, "a"), (5, "")]


def test_empty_table(documents, spark):
    none = documents((1, "a")).filter("false")
    assert exact_duplicates(none).count() == 0 and drop_duplicates(none).count() == 0
