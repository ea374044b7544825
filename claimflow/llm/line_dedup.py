"""Drop lines that many documents share.

The counts of line keys live in sorted runs on levels, as in a log-structured store. A new batch
of documents is anti-joined with the lines already known to be frequent and adds its own counts
as a run; when a level has gathered several runs, they are merged into one run of the next level.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read, stored

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def _hashed(key: Column) -> dict[str, Column]:
    """Two independent 64-bit hashes: together they don't collide at any corpus size."""
    return {"key_a": F.xxhash64(key), "key_b": F.xxhash64(F.lit(1), key)}


@dataclass
class LineRuns:
    """Document counts of line keys in levelled, sorted runs.

    ``min_docs`` is the number of documents that makes a line frequent. ``fanout`` runs on a
    level are merged into one of the next level, so n batches leave about log(n) runs.
    """

    min_docs: int = 10
    fanout: int = 3
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionAll(run)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        run = counts.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
        self.levels[level].append(stored(run, f"line-run-{level}"))

    def add(self, lines: DataFrame) -> None:
        """Count one batch: ``lines`` has one row per document and distinct line key."""
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"))
        known = [run.filter(F.col("n_docs") >= self.min_docs) for run in self._runs()]
        for run in known:
            counts = counts.join(run, KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            level += 1
            self._write(merged, level)

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches so far."""
        if not self._runs():
            raise ValueError("no batch has been added")
        return self._merged(self._runs()).filter(F.col("n_docs") >= self.min_docs).select(*KEY)


def drop_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Texts are split at line feeds; a null or empty text is one empty line. Lines are compared
    by ``line_key``; empty keys are never dropped. Returns the id, ``n_lines``, ``n_dropped`` and
    the kept ``text``. Documents are counted in ``batches`` by id, as they would arrive, and
    judged by the counts of all of them. Rows that repeat both id and text count as one document
    and are each returned. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    document = {"doc_a": F.xxhash64("id", "text"), "doc_b": F.xxhash64(F.lit(1), "id", "text")}
    lines = (rows.select("id", *[c.alias(n) for n, c in document.items()],
                         F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line", line_key(F.col("line"))))
    lines = stored(lines.select("id", "doc_a", "doc_b", "place", (F.col("line") == "").alias("empty"),
                                *[c.alias(n) for n, c in _hashed(F.col("line")).items()]), "line-keys")

    first, last = lines.agg(F.min("id"), F.max("id")).first()
    width = ((last or 0) - (first or 0)) // batches + 1
    runs = LineRuns(min_docs)
    for n in range(batches):
        start = (first or 0) + n * width
        batch = F.col("id").between(start, start + width - 1)
        if n == 0:
            batch = batch | F.col("id").isNull()
        runs.add(lines.filter(batch & ~F.col("empty")).select("doc_a", "doc_b", *KEY).distinct())

    # Stored, so that the join can split the rows of a very common line.
    frequent = stored(runs.frequent(), "frequent-lines")
    flags = (lines.filter("not empty").join(frequent, KEY).groupBy("doc_a", "doc_b")
             .agg(F.collect_set("place").alias("drop")))
    marked = rows.withColumns(document).join(flags, ["doc_a", "doc_b"], "left")
    all_lines = F.split("text", "\n")
    # A map from place to line makes removing many lines of a long text linear.
    kept = F.array_join(F.transform(
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("drop"))),
        lambda place: F.get(F.col("lines"), place)), "\n")
    return (marked.withColumn("lines", all_lines)
            .select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias("text")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document and the hash of what is left."""
    kept = drop_frequent_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
