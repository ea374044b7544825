"""Policies that batch dates share, from one small stored sketch per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import batch_date, is_blank
from claimflow.session import fresh_dir
from claimflow.sources.tables import raw_policies
from claimflow.sources.warehouse import read_or_empty

SKETCH_SCHEMA = "fecha_proceso date, polizas binary"
#: A sketch keeps up to 2 ** 17 hashes (1 MB). Its standard error is 0.3% of the policies of both dates; up to
#: about that many policies a date, counts are exact.
LOG_ENTRIES = 17


def add_sketches(policies: DataFrame, store: str) -> DataFrame:
    """Store a sketch of the policy ids of each batch date that has none yet; return the sketches of all dates.

    The names of the files tell the dates, so that only the rows of new dates' files are read.
    """
    spark = policies.sparkSession
    schema = spark.createDataFrame([], SKETCH_SCHEMA).schema
    # A row per landed file and per date: bounded by the calendar.
    known = {r[0] for r in read_or_empty(spark, store, schema).select("fecha_proceso").collect()}
    files = policies.select("archivo").distinct().withColumn("dia", batch_date("archivo")).collect()
    new = [r.archivo for r in files if r.dia is not None and r.dia not in known]
    if new:
        (policies.where(F.col("archivo").isin(new) & ~is_blank("poliza_id"))
         .groupBy(batch_date("archivo").alias("fecha_proceso")).agg(F.theta_sketch_agg("poliza_id", LOG_ENTRIES).alias("polizas"))
         .write.mode("append").parquet(store))
    return read_or_empty(spark, store, schema)


def compare_dates(sketches: DataFrame) -> DataFrame:
    """Estimated policies that any two dates share, and those that only the later or the earlier one has."""
    dates = [r[0] for r in sketches.select("fecha_proceso").collect()]  # bounded by the calendar
    if not dates:
        return sketches.sparkSession.createDataFrame([], "desde date, hasta date, comunes long, nuevas long, ausentes long")
    later = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d > F.col("desde"))
    first = sketches.select(F.col("fecha_proceso").alias("desde"), F.col("polizas").alias("a")).withColumn("hasta", F.explode(later))
    pairs = first.join(sketches.select(F.col("fecha_proceso").alias("hasta"), F.col("polizas").alias("b")), "hasta")
    estimate = F.theta_sketch_estimate
    return pairs.select("desde", "hasta", estimate(F.theta_intersection("a", "b")).alias("comunes"),
                        estimate(F.theta_difference("b", "a")).alias("nuevas"), estimate(F.theta_difference("a", "b")).alias("ausentes"))


def policy_overlap_by_date(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Estimate how many policies any two batch dates share; a date sent twice shows at once."""
    policies = raw_policies(spark, root).select(C.KEY_COLUMN[C.POLICY_TABLE], "archivo")
    return compare_dates(add_sketches(policies, store or fresh_dir(spark, "policy-sketches")))
