"""Helpers shared by the corpus operators: stored intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import fresh_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared working folder and read it back.

    The table cuts the lineage: steps that use it several times don't recompute it, and
    a lost executor costs only its own tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*cols: Column, seed: int = 0) -> Column:
    """A reproducible uniform number in [0, 1) drawn from the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def running_total(df: DataFrame, key: str, value: str, order: Column, ties: list[str],
                  rows_per_bucket: int = 2_000) -> DataFrame:
    """Add ``before``, the total of ``value`` over the rows of the same key that come earlier.

    ``order`` is a uniform number in [0, 1) that fixes the order within a key; rows with
    the same number are ordered by ``ties``. A key's rows are dealt into buckets of about
    ``rows_per_bucket`` neighbours, so that a key with a third of all rows is numbered by
    many tasks; only the buckets' totals are added up per key. Null keys form one key.
    """
    placed = df.withColumn("_order", order).withColumn("_key", F.col(key))
    counts = placed.groupBy(F.col("_key").alias("_k")).agg(F.count("*").alias("_rows"))
    placed = (placed.join(counts, F.col("_key").eqNullSafe(F.col("_k")))
              .withColumn("_bucket", F.floor(F.col("_order")
                                             * F.ceil(F.col("_rows") / rows_per_bucket)))
              .drop("_k", "_rows"))
    totals = (placed.groupBy(F.col("_key").alias("_k"), F.col("_bucket").alias("_b"))
              .agg(F.sum(value).alias("_total")))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    within = (Window.partitionBy("_key", "_bucket").orderBy("_order", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_bucket") == F.col("_b"))
    return (placed.join(totals, same)
            .withColumn("before", F.col("_base") + F.col("_within"))
            .drop("_key", "_order", "_bucket", "_within", "_k", "_b", "_total", "_base"))
