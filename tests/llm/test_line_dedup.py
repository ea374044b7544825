from pyspark.sql import functions as F

from claimflow.llm.line_dedup import LineRuns, drop_frequent_lines


def test_lines_of_many_documents_go(documents):
    shared = [" Footer\t", "FOOTER", "footer"]
    rows = [(i, f"own {i}\n{shared[i % 3]}\n\nfooter") for i in range(10)]
    rows += [(20, "nine"), (21, None), (22, ""), (23, "footers"), (24, "É\nfooter")]
    rows += [(30 + i, "nine\nnine") for i in range(8)]
    got = {r.doc_id: r for r in drop_frequent_lines(documents(*rows), min_docs=10).collect()}
    assert (got[0].n_lines, got[0].n_dropped, got[0].text) == (4, 2, "own 0\n")
    assert [(got[i].n_lines, got[i].n_dropped, got[i].text) for i in (20, 21, 22, 23, 24)] == [
        (1, 0, "nine"), (1, 0, ""), (1, 0, ""), (1, 0, "footers"), (2, 1, "É")]
    assert got[30].text == "nine\nnine"


def test_all_lines_dropped_and_repeated_rows(documents):
    rows = [(i, "x") for i in range(3)] + [(0, "x"), (None, "x\ny"), (None, "y")]
    got = sorted((r.doc_id or -1, r.text) for r in drop_frequent_lines(documents(*rows), min_docs=4).collect())
    assert got == [(-1, ""), (-1, ""), (-1, "y"), (-1, "y"), (1, ""), (2, "")]


def test_many_batches_are_compacted_and_count_alike(documents, spark):
    docs = documents(*[(i, f"line {i % 13}\nline {i % 5}") for i in range(130)])
    by_batches = {n: sorted(map(tuple, drop_frequent_lines(docs, batches=n, min_docs=26).collect())) for n in (1, 7)}
    assert by_batches[1] == by_batches[7]
    runs = LineRuns(min_docs=2, fanout=2)
    for n in range(4):
        runs.add(spark.range(3).select(F.lit(n).alias("doc_a"), F.col("id").alias("key_a"), (F.col("id") + n).alias("key_b")))
    assert [len(level) for level in runs.levels] == [0, 0, 1]


def test_empty_table(documents):
    assert drop_frequent_lines(documents((1, "a")).filter("false")).count() == 0
