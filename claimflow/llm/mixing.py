"""Mix sources to target weights along a time-varying curriculum.

Each source gets a share of the words in the mix. A schedule says how its weight changes in
the course of training; integrating it gives the words demanded up to any moment, and inverting
that gives the moment at which each document is due. Sorting by it lays out the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import read, running_total, stored, uniform

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How the weight of those sources moves from the start to the end of training, repeating;
#: each pair is relative to the source's mean weight.
RAMPS = ((0.8, 1.2), (1.0, 1.0), (1.5, 0.5))
#: Words in the mix per word in the corpus.
BUDGET = 1.5
#: Times that a document can be taken at most.
MOST_PASSES = 2


def word_count(text: str) -> Column:
    """Runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   ramps: Sequence[tuple[float, float]] = RAMPS, budget: float = BUDGET) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per document with ``source`` and ``size``. The budget is shared by
    weight; a share stops at MOST_PASSES times its source's size and the excess goes to the
    other sources by weight. That fixes one level: each target is ``level * weight`` or the stop.
    """
    def cycle(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (F.col("place") % len(values) + 1).cast("int"))

    # One row per source from here on; a null source comes last.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sources.withColumn("place", F.row_number().over(by_name) - 1)
               .withColumns({"weight": cycle(weights), "ramp_from": cycle([a for a, _ in ramps]),
                             "ramp_to": cycle([b for _, b in ramps]),
                             "stop": F.col("source_size") * float(MOST_PASSES)}))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "place")
    filled = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    still_open = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    words = F.sum("source_size").over(everywhere) * budget
    level = (words - F.coalesce(F.sum("stop").over(filled), F.lit(0.0))) / F.sum("weight").over(still_open)
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))
    sources = sources.withColumn("level", F.coalesce(F.max(fits).over(everywhere), F.lit(float("inf"))))
    return sources.select("source", "source_size", "ramp_from", "ramp_to",
                          F.least(F.col("level") * F.col("weight"), F.col("stop")).alias("target"))


def due(demanded: Column, ramp_from: Column, ramp_to: Column) -> Column:
    """The moment in [0, 1] at which a source's share ``demanded`` of its words has been asked for.

    The weight moves in a line from ``ramp_from`` to ``ramp_to``, so the words asked for up to t
    are ``from * t + (to - from) * t^2 / 2`` of their total; this solves for t.
    """
    area = demanded * (ramp_from + ramp_to) / 2
    root = F.sqrt(F.greatest(ramp_from * ramp_from + 2 * (ramp_to - ramp_from) * area, F.lit(0.0)))
    return 2 * area / (ramp_from + root)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 17, **targets) -> DataFrame:
    """What the mix takes of each document, and when.

    Returns the id, ``size``, ``source_size``, ``target`` (its source's), ``taken`` (words, repeats
    counted) and ``positions`` (one moment in [0, 1] per pass; empty if not taken). A source's
    documents are taken in a reproducible random order, whole passes first, until the target is met.
    Documents without words have size 0 and are taken as often as their source is in full. Null
    sources form one source. Repeated rows count each. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "word-counts")
    shares = source_targets(sizes, **targets)
    placed = running_total(sizes, "source", "size", uniform(F.col("id"), seed=seed), ["id", "size"])
    placed = placed.join(shares.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    passes = F.col("whole") + F.when(F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)
    middle = F.col("before") + F.col("size") / 2
    moments = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(MOST_PASSES)), lambda p: p < F.col("passes")),
        lambda p: due(F.when(F.col("target") > 0,
                             F.least((p * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)))
                      .otherwise(0.0), F.col("ramp_from"), F.col("ramp_to")))
    return (placed.withColumn("whole", whole).withColumn("passes", passes)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("passes")).alias("taken"), moments.alias("positions")))


def curriculum(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Columns stay as they are. Rows are told apart by all their values, so that repeated and null ids keep places of their
    own; rows that are equal throughout share theirs. Columns can be of any type but maps.
    """
    values = [F.col(f"`{c}`") for c in docs.columns]
    key = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")).alias("_key")
    sizes = docs.select(key, F.col(text_col).alias("_text"), F.col(source_col).alias("_source"))
    mixed = stored(mix(sizes, "_key", "_text", "_source", **options).select("_key", "positions"), "places")
    places = mixed.select(F.col("_key").alias("_place_of"), F.explode("positions").alias("_position"))
    # Stored, so that its size is known: where it is small, the rows of docs need no shuffle to be told apart.
    repeated = stored(mixed.groupBy("_key").count().filter("count > 1").select(F.col("_key").alias("_repeated")), "repeated-rows")
    rows = docs.select(key, F.struct("*").alias("_row"), F.col(id_col).alias("_id"))
    same = F.col("_key") == F.col("_repeated")
    once = rows.join(repeated, same, "left_anti").unionAll(
        rows.join(repeated, same, "left_semi").groupBy("_key").agg(F.first("_row"), F.first("_id")))
    return (once.join(places, F.col("_key") == F.col("_place_of"))
            .orderBy("_position", "_id", "_key").select("_row.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, in order of their first place in training."""
    mixed = mix(read(spark, root, "documents"))
    return mixed.orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")
