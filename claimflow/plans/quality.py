"""Quality jobs: file checks, violation counts, scores and batch verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators import manifest as M
from claimflow.operators import quality as Q
from claimflow.operators import rules as R
from claimflow.operators.inference import file_column_types
from claimflow.plans.measures import stored_measures
from claimflow.sources.tables import landing, manifest


def validate_batch_files(spark: SparkSession, root: str, threshold: float = C.CORRUPTION_THRESHOLD,
                         store: str | None = None) -> DataFrame:
    """Verdict of every batch date in the manifest: rows, errors, rate, verdict, reason.

    With ``store``, a folder of measures kept from earlier calls, only dates with new or replaced files are scanned.
    """
    land = landing(spark, root)
    stats = stored_measures(land, store) if store else Q.file_measures(land.policies, land.claims, land.files)
    return Q.verdicts(land.files, stats, threshold)


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Violations over rows of both tables per batch date with rows, whatever its state."""
    land = landing(spark, root)
    return Q.quality_scores(Q.file_measures(land.policies, land.claims, land.files))


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's errors broken into the six rules, as a long table."""
    land = landing(spark, root)
    return Q.rule_counts(land.policies, land.claims, land.files)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blank cells per batch date, table and header column."""
    land = landing(spark, root)
    return Q.null_profile(land.policies, land.claims, land.files)


def non_positive_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Zero or negative amounts per batch date and amount column."""
    land = landing(spark, root)
    return Q.non_positive_amounts(land.policies, land.claims)


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose policy is not among the same batch's policy rows."""
    land = landing(spark, root)
    return Q.orphan_claims(land.policies, land.claims)


def fault_presence(spark: SparkSession, root: str) -> DataFrame:
    """Whether each kind of fault occurs per batch date."""
    land = landing(spark, root)
    return Q.fault_presence(land.policies, land.claims, land.files)


def unreadable_values(spark: SparkSession, root: str) -> DataFrame:
    """Amount cells that are neither blank nor numbers, per file and column."""
    land = landing(spark, root)
    return Q.unreadable_values(land.policies, C.POLICY_TABLE).unionByName(
        Q.unreadable_values(land.claims, C.CLAIM_TABLE))


def cast_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of every raw amount text with its class and value."""
    land = landing(spark, root)
    return Q.amount_dictionary(land.policies, C.POLICY_TABLE).unionByName(
        Q.amount_dictionary(land.claims, C.CLAIM_TABLE))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines and repeated keys within each landed file."""
    land = landing(spark, root)
    return Q.duplicate_rows(land.policies.drop("fecha_proceso"), C.POLICY_TABLE).unionByName(
        Q.duplicate_rows(land.claims.drop("fecha_proceso"), C.CLAIM_TABLE))


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing from each landed file's header."""
    return M.missing_columns(manifest(spark, root))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts per file kind, with file counts and date span."""
    return M.header_variants(manifest(spark, root))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived after their batch's scheduled run."""
    return M.late_files(manifest(spark, root))


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each batch date's files and whether the batch is complete enough to judge."""
    return M.batch_manifest(manifest(spark, root))


def daily_quality_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each batch's error rate against the mean of the scores dated in its trailing window.

    Each score is copied to the ``days`` dates whose window covers it and joined back on
    the date, an equi-join, so no window runs over all dates in one task.
    """
    scores = quality_score(spark, root).select("fecha_proceso", "tasa_error")
    spread = scores.select(
        F.explode(F.sequence(F.col("fecha_proceso"),
                             F.date_add(F.col("fecha_proceso"), days - 1))).alias("fecha_proceso"),
        F.col("tasa_error").alias("_t"))
    window = scores.join(spread, "fecha_proceso", "left").groupBy("fecha_proceso", "tasa_error").agg(
        F.avg("_t").alias("media_7d"), F.count("_t").cast("int").alias("dias"))
    return window.withColumn("sobre_media", F.col("tasa_error") > F.col("media_7d"))


def dropped_claim_files(spark: SparkSession, root: str, lateness_hours: int = 24) -> DataFrame:
    """Claim files that arrive more than ``lateness_hours`` after their batch's scheduled
    run, which the per-batch claim totals leave out, with their delay and row count."""
    late = M.late_files(manifest(spark, root)).where(
        (F.col("tabla") == C.CLAIM_TABLE) & (F.col("retraso_min") > lateness_hours * 60))
    rows = landing(spark, root).claims.groupBy(F.col("archivo").alias("ruta")).agg(
        F.count(F.lit(1)).alias("filas"))
    return late.join(rows, "ruta", "left").select(
        "ruta", "fecha_proceso", "llegada", "retraso_min",
        F.coalesce(F.col("filas"), F.lit(0)).cast("long").alias("filas"))


def custom_rule_check(spark: SparkSession, root: str, rules: DataFrame | None = None) -> DataFrame:
    """Rows and failures per batch date and rule of a rule table (tabla, columna, regla, valores)."""
    land = landing(spark, root)
    return R.check_rules({C.POLICY_TABLE: land.policies, C.CLAIM_TABLE: land.claims}, R.default_rules(spark) if rules is None else rules)


def inferred_file_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The type that fits all values of each column named by each file's header."""
    land = landing(spark, root)
    types = None
    for table in (C.POLICY_TABLE, C.CLAIM_TABLE):
        found = file_column_types(land.raw(table), C.DATA_COLUMNS[table])
        types = found if types is None else types.unionByName(found)
    heads = land.files.select("ruta", F.posexplode("encabezado").alias("posicion", "columna"))
    return heads.join(types.withColumnRenamed("archivo", "ruta"), ["ruta", "columna"], "left").select(
        "ruta", "columna", (F.col("posicion") + 1).alias("posicion"), F.coalesce("tipo", F.lit("STRING")).alias("tipo"))
