"""Sample-data jobs: generated policy and claim tables, faults, and batch CSV files."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow import contracts as C
from claimflow.functions import batch_date, is_blank
from claimflow.operators import ingest as I
from claimflow.operators import synth as G
from claimflow.session import fresh_dir, materialize
from claimflow.sources import csvfiles
from claimflow.sources.tables import raw_claims, raw_policies

DEFAULT_POLICIES = 10_000
DEFAULT_CLAIMS = 2_000
DEFAULT_SEED = 42
DEFAULT_RATE = 0.05


def reference_date(spark: SparkSession, root: str) -> dt.date:
    """The latest batch date named by the landed policy files (one small aggregate)."""
    files = raw_policies(spark, root).select("archivo").distinct()
    return files.agg(F.max(batch_date("archivo"))).first()[0]


def synth_policies(spark: SparkSession, root: str, n: int = DEFAULT_POLICIES, seed: int = DEFAULT_SEED,
                   as_of: dt.date | None = None, rate: float = DEFAULT_RATE) -> DataFrame:
    """``n`` generated policies with faults, dated back from the latest landed batch."""
    return G.policies(spark, n, seed, as_of or reference_date(spark, root), rate)


def synth_claims(spark: SparkSession, root: str, m: int = DEFAULT_CLAIMS, n: int = DEFAULT_POLICIES,
                 seed: int = DEFAULT_SEED, as_of: dt.date | None = None,
                 rate: float = DEFAULT_RATE) -> DataFrame:
    """``m`` generated claims against the ``n`` generated policies, with orphans and faults."""
    return G.claims(spark, m, n, seed, as_of or reference_date(spark, root), rate=rate)


def synth_weighted_claims(spark: SparkSession, root: str, weights: DataFrame | None = None, m: int | None = None,
                          seed: int = DEFAULT_SEED, as_of: dt.date | None = None) -> DataFrame:
    """Generated claims that fall on policies as unevenly as the landed ones do, or as ``weights`` say."""
    landed = raw_claims(spark, root)
    if weights is None:
        weights = landed.where(~is_blank("poliza_id")).groupBy("poliza_id").agg(F.count(F.lit(1)).alias("peso"))
    day = as_of or landed.select("archivo").distinct().agg(F.max(batch_date("archivo"))).first()[0]
    return G.weighted_claims(weights, m, seed, day)


def inject_faults(spark: SparkSession, root: str, n: int = DEFAULT_POLICIES, rate: float = DEFAULT_RATE,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Faults injected into a fault-free generated policy table."""
    clean = G.policies(spark, n, seed, reference_date(spark, root), rate=None)
    return G.inject_faults(clean, rate, seed, "poliza_id")


def generate_batch_files(spark: SparkSession, root: str, output: str | None = None,
                         n: int = DEFAULT_POLICIES, m: int = DEFAULT_CLAIMS,
                         day: dt.date | None = None, seed: int = DEFAULT_SEED,
                         rate: float = DEFAULT_RATE) -> DataFrame:
    """Write one dated pair of sample CSV files under ``output``; one row per file.

    Each file is written as Spark writes CSV: a folder named ``entrada/<tabla>_YYYYMMDD.csv``
    of headed part files, replaced whole on a rerun. The same parameters write the same
    bytes.
    """
    output = output or fresh_dir(spark, "muestra")
    day = day or reference_date(spark, root)
    stamp = day.strftime("%Y%m%d")
    written = []
    for table, df, rows in (
        (C.POLICY_TABLE, G.policies(spark, n, seed, day, rate), n),
        (C.CLAIM_TABLE, G.claims(spark, m, n, seed, day, rate=rate), m),
    ):
        ruta = f"entrada/{table}_{stamp}.csv"
        csvfiles.write_csv(G.as_csv_text(df), f"{output}/{ruta}")
        written.append((ruta, table, rows, list(df.columns)))
    schema = T.StructType([
        T.StructField("ruta", T.StringType()), T.StructField("tabla", T.StringType()),
        T.StructField("filas", T.LongType()), T.StructField("columnas", T.ArrayType(T.StringType()))])
    return spark.createDataFrame(written, schema)


def batch_csv_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the ingested batches back as CSV, at ``salida/fecha_proceso=YYYY-MM-DD/<tabla>.csv``.

    Files hold the contract columns in contract order (``canal`` after ``region``), null as
    an empty field and dates as YYYY-MM-DD; reading them back as text and retyping gives
    the same rows. Each is a folder of headed parts, so many tasks write a large day. A batch
    date with rows in only one table gets a header-only file for the other. Only the dates
    written are replaced.
    """
    output = output or fresh_dir(spark, "salida")
    typed = {C.POLICY_TABLE: I.typed_policies(raw_policies(spark, root)),
             C.CLAIM_TABLE: I.typed_claims(raw_claims(spark, root))}
    counts = materialize(reduce(DataFrame.unionByName, [
        rows.groupBy("fecha_proceso").agg(F.count(F.lit(1)).alias("filas")).select(
            "fecha_proceso", F.lit(table).alias("tabla"), "filas") for table, rows in typed.items()]))
    # Pairs of batch date and table: bounded by the calendar.
    filled = {(r.fecha_proceso, r.tabla) for r in counts.collect()}
    for table, rows in typed.items():
        days = {day: (day, table) in filled for day, _ in filled}
        _export_days(rows.select(*C.DATA_COLUMNS[table], "fecha_proceso"), days, f"{output}/salida", f"{table}.csv")
    return counts.select("fecha_proceso", "tabla", F.concat(
        F.lit("salida/fecha_proceso="), F.date_format("fecha_proceso", "yyyy-MM-dd"), F.lit("/"), "tabla", F.lit(".csv"),
    ).alias("ruta"), "filas")


def _export_days(rows: DataFrame, days: dict[dt.date, bool], output: str, name: str) -> None:
    """Write all days in one job, then move each to its place; ``days`` tells which of them have rows.

    A day that an earlier export has written is written again in its place instead.
    """
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(output).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    staged = f"{output}/_{name}-{uuid.uuid4().hex}"
    csvfiles.write_csv(rows, staged, partition_by=["fecha_proceso"])
    for day, has_rows in days.items():
        folder = f"fecha_proceso={day.isoformat()}"
        target = path(f"{output}/{folder}/{name}")
        if has_rows and not fs.exists(target):
            fs.mkdirs(target.getParent())
            fs.rename(path(f"{staged}/{folder}"), target)
        else:
            only = rows.where(F.col("fecha_proceso") == day) if has_rows else spark.createDataFrame([], rows.schema)
            csvfiles.write_csv(only.drop("fecha_proceso"), f"{output}/{folder}/{name}")
    fs.delete(path(staged), True)
