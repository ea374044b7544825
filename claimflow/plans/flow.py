"""The daily flow and its batch variants: judge, route, load, quarantine and audit.

One Spark application handles one batch date or many. Each date is judged alone from the
compact violation profile; accepted dates load their product summary into the summary
table (replacing only their partitions), rejected dates have their raw rows written whole
to the quarantine, and every file of every judged date gets an audit row. The parsed
inputs are read once and kept only for the duration of the job.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow import contracts as C
from claimflow.operators import ingest as I
from claimflow.operators import quality as Q
from claimflow.operators import summary as S
from claimflow.session import fresh_dir, materialize
from claimflow.sources import warehouse as W
from claimflow.sources.csvlines import csv_landing, file_manifest, file_names, line_faults, read_records
from claimflow.sources.tables import Landing, audit_history, landing, on_dates, read_table, summary_history

CARGADO = "cargado"
CUARENTENA = "cuarentena"
BLOQUEADO = "bloqueado"


@dataclass
class Judged:
    """A landing restricted to some dates, with its per-file stats and per-date verdicts."""

    land: Landing
    stats: DataFrame
    verdicts: DataFrame


def judge(land: Landing, threshold: float = C.CORRUPTION_THRESHOLD) -> Judged:
    """Per-file stats and per-date verdicts, each materialised once with lineage cut.

    Both are small (one row per file, one per date) and every later step of the flow reads
    the verdicts, so storing them saves re-planning their joins at each use.
    """
    stats = materialize(Q.file_measures(land.policies, land.claims, land.files))
    return Judged(land, stats, materialize(Q.verdicts(land.files, stats, threshold)))


def _persist(land: Landing) -> Landing:
    return Landing(policies=land.policies.persist(StorageLevel.MEMORY_AND_DISK),
                   claims=land.claims.persist(StorageLevel.MEMORY_AND_DISK),
                   files=land.files)


def _release(land: Landing) -> None:
    land.policies.unpersist()
    land.claims.unpersist()


def load_accepted(spark: SparkSession, judged: Judged, warehouse: W.Warehouse,
                  dates: DataFrame) -> None:
    """Replace the summary partitions of the given accepted dates with their new summary."""
    d = F.broadcast(dates.select("fecha_proceso"))
    pol = S.clean_policies(judged.land.policies.join(d, "fecha_proceso", "left_semi"))
    cla = S.clean_claims(judged.land.claims.join(d, "fecha_proceso", "left_semi"))
    summary = materialize(S.summary_columns(S.product_summary(pol, cla)))
    # Accepted dates without any summary row still lose their old rows.
    empty = [r[0] for r in dates.select("fecha_proceso").join(
        summary.select(F.col("fecha_carga").alias("fecha_proceso")), "fecha_proceso",
        "left_anti").collect()]
    W.replace_partitions(spark, summary, warehouse.summary, C.SUMMARY_SCHEMA,
                         C.SUMMARY_PARTITION, empty)


def quarantine(judged: Judged, warehouse: W.Warehouse, reasons: DataFrame) -> None:
    """Hold the raw rows of the given rejected dates in the quarantine tables.

    Every judged date that isn't among them leaves the quarantine.
    """
    days = [r[0] for r in judged.verdicts.select("fecha_proceso").collect()]
    for table in (C.POLICY_TABLE, C.CLAIM_TABLE):
        W.quarantine_rows(judged.land.raw(table), reasons, warehouse.quarantine(table), days)


def audit(judged: Judged, dates: DataFrame, run_id: str, seconds: int) -> DataFrame:
    """Audit rows of every file of the given dates."""
    d = F.broadcast(dates.select("fecha_proceso"))
    files = judged.land.files.join(d, "fecha_proceso", "left_semi")
    return Q.audit_records(files, judged.stats, judged.verdicts, F.lit(run_id), F.lit(seconds))


def init_warehouse(spark: SparkSession, root: str, warehouse: W.Warehouse,
                   audit_seed: bool = False) -> None:
    """Create the summary table from ``resumen_historico`` (and the audit table) if absent."""
    W.create_table(spark, warehouse.summary, C.SUMMARY_SCHEMA, C.SUMMARY_PARTITION,
                   seed=summary_history(spark, root))
    W.create_table(spark, warehouse.audit, C.AUDIT_SCHEMA, C.AUDIT_PARTITION,
                   seed=audit_history(spark, root) if audit_seed else None)


def run_dates(spark: SparkSession, root: str, warehouse: W.Warehouse,
              dates: DataFrame | None = None, run_id: str | None = None,
              threshold: float = C.CORRUPTION_THRESHOLD, keep_parsed: bool = True,
              land: Landing | None = None) -> DataFrame:
    """Run the daily flow for ``dates`` (all landed dates when None) as one job.

    The input is ``land``, or else the landed tables under ``root``.

    Returns the audit rows written by this run. Each date is judged alone, so a rejected
    date never holds up another, and the outcome does not depend on processing order.
    With ``keep_parsed`` the input is scanned once and its rows kept (memory, then local
    disk) until the job ends; without it, the summary and quarantine steps re-read only
    the columns and dates they need, which costs less than caching a very large backfill.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:16]}"
    _process(on_dates(land or landing(spark, root), dates), warehouse, run_id, threshold, keep_parsed)
    return W.read_or_empty(spark, warehouse.audit, C.AUDIT_SCHEMA).where(
        F.col("proceso_id") == run_id)


def _process(land: Landing, warehouse: W.Warehouse, run_id: str, threshold: float, keep_parsed: bool) -> Judged:
    """Judge, load or quarantine, and audit every batch date of a landing."""
    start = time.time()
    land = _persist(land) if keep_parsed else land
    try:
        judged = judge(land, threshold)
        v = judged.verdicts
        accepted = v.where(F.col("estado_final") == C.VALID).select("fecha_proceso")
        rejected = v.where(F.col("estado_final") == C.CORRUPT).select("fecha_proceso", "motivo")
        if not accepted.isEmpty():
            load_accepted(land.files.sparkSession, judged, warehouse, accepted)
        quarantine(judged, warehouse, rejected)
        rows = audit(judged, v, run_id, int(time.time() - start))
        W.append_rows(rows, warehouse.audit, C.AUDIT_SCHEMA, C.AUDIT_PARTITION)
    finally:
        _release(land)
    return judged


def reprocess_batches(land: Landing, warehouse: str, run_id: str | None = None,
                      threshold: float = C.CORRUPTION_THRESHOLD) -> DataFrame:
    """Take in files that were delivered again for batch dates held in quarantine.

    ``land`` has the new files of whole dates and nothing else, so no other date is judged or loaded. Dates that are now
    accepted get their summary and leave the quarantine; for dates still rejected the new rows replace the old ones there.
    The audit table keeps its rows and gets new ones. Returns each date's verdict, with the reason it was held for before.
    """
    spark, wh = land.files.sparkSession, W.Warehouse(warehouse)
    held_rows = T.StructType([T.StructField("motivo", T.StringType()), T.StructField("fecha_proceso", T.DateType())])
    held = [W.read_or_empty(spark, wh.quarantine(t), held_rows).select("fecha_proceso", "motivo") for t in C.DATA_COLUMNS]
    before = materialize(held[0].unionByName(held[1]).distinct().withColumnRenamed("motivo", "motivo_antes"))
    verdicts = _process(land, wh, run_id or f"run-{uuid.uuid4().hex[:16]}", threshold, keep_parsed=True).verdicts
    return verdicts.join(before, "fecha_proceso", "left").select(
        "fecha_proceso", "motivo_antes", "filas", "errores", "tasa_error", "estado_final", "motivo")


def _warehouse(spark: SparkSession, root: str, warehouse: str | None,
               audit_seed: bool = False) -> W.Warehouse:
    wh = W.Warehouse(warehouse or fresh_dir(spark, "warehouse"))
    init_warehouse(spark, root, wh, audit_seed)
    return wh


def _one_date(spark: SparkSession, day: str) -> DataFrame:
    return spark.range(1).select(F.to_date(F.lit(day)).alias("fecha_proceso"))


def latest_batch_date(spark: SparkSession, root: str) -> str:
    """The latest batch date in the manifest (one small aggregate)."""
    from claimflow.sources.tables import manifest
    return str(manifest(spark, root).agg(F.max("fecha_proceso")).first()[0])


def daily_flow(spark: SparkSession, root: str, batch_date: str | None = None,
               warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run one batch date end to end and return its audit rows.

    Defaults to the latest landed batch date. The summary table starts as the historic
    summary when the warehouse is new.
    """
    day = batch_date or latest_batch_date(spark, root)
    wh = _warehouse(spark, root, warehouse)
    return run_dates(spark, root, wh, _one_date(spark, day), run_id)


def backfill_flow(spark: SparkSession, root: str, warehouse: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Run the daily flow for every landed batch date in one job; return all audit rows."""
    wh = _warehouse(spark, root, warehouse)
    return run_dates(spark, root, wh, None, run_id)


def csv_folder_backfill(spark: SparkSession, folder: str, warehouse: str | None = None,
                        history: DataFrame | None = None, batch_date: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Run the daily flow straight from a folder of CSV files; return the run's audit rows.

    Header, encoding, malformed lines and rows come from the files, which stay untouched. A new summary table
    starts as ``history``. With ``batch_date`` only that date is run, else all.
    """
    wh = W.Warehouse(warehouse or fresh_dir(spark, "warehouse"))
    W.create_table(spark, wh.summary, C.SUMMARY_SCHEMA, C.SUMMARY_PARTITION, seed=history)
    W.create_table(spark, wh.audit, C.AUDIT_SCHEMA, C.AUDIT_PARTITION)
    dates = _one_date(spark, batch_date) if batch_date else None
    return run_dates(spark, folder, wh, dates, run_id, land=csv_landing(spark, folder))


def csv_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every CSV file of a folder from its own content."""
    return file_manifest(read_records(spark, folder), file_names(spark, folder)).drop("cabeza")


def csv_folder_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed policy and claim rows of a folder of CSV files as two tables under ``output``; return the policies.

    Quoted fields may hold line breaks, commas and quotes. Malformed lines are no rows; nothing in a file fails the job.
    """
    output, land = output or fresh_dir(spark, "csv-tables"), csv_landing(spark, folder)
    I.typed_policies(land.policies).write.parquet(f"{output}/{C.POLICY_TABLE}")
    I.typed_claims(land.claims).write.parquet(f"{output}/{C.CLAIM_TABLE}")
    return spark.read.parquet(f"{output}/{C.POLICY_TABLE}")


def csv_line_faults(spark: SparkSession, root: str) -> DataFrame:
    """Every faulty line of the landed CSV files, by its position."""
    return line_faults(read_table(spark, root, "lineas_csv"))


def audit_log_after_backfill(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The whole audit table after a backfill on top of the earlier log."""
    wh = _warehouse(spark, root, warehouse, audit_seed=True)
    run_dates(spark, root, wh)
    return W.read_or_empty(spark, wh.audit, C.AUDIT_SCHEMA)


def finished_dates(spark: SparkSession, root: str, warehouse: W.Warehouse) -> DataFrame:
    """Dates with an audit row carrying a final status (runs that completed)."""
    audit_rows = W.read_or_empty(spark, warehouse.audit, C.AUDIT_SCHEMA)
    return audit_rows.where(F.col("estado_final").isNotNull()).select("fecha_proceso").distinct()


def resume_after_stop(spark: SparkSession, root: str, warehouse: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Process only the landed dates without a finished audit record.

    The audit table starts as the historic audit log when the warehouse is new. Returns
    each processed date's verdict and reason.
    """
    wh = _warehouse(spark, root, warehouse, audit_seed=True)
    files = landing(spark, root).files
    todo = materialize(files.select("fecha_proceso").distinct().join(
        finished_dates(spark, root, wh), "fecha_proceso", "left_anti"))
    audit_rows = run_dates(spark, root, wh, todo, run_id)
    return audit_rows.groupBy("fecha_proceso").agg(
        F.first("estado_final").alias("estado_final"), F.first("mensaje_error").alias("motivo"))


def sequential_backfill(spark: SparkSession, root: str, warehouse: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Process dates one after the other, as a schedule that depends on the previous day does.

    A date's files are read only once the date before it is loaded. The first rejected date
    is quarantined and ends the run; every later date is blocked, and none of its rows is
    read. Once the blocking date is cleared, a rerun continues from it: dates that an
    earlier run has loaded are neither judged nor audited again. Rows come in date order.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:16]}"
    wh = _warehouse(spark, root, warehouse)
    land = landing(spark, root)
    log = W.read_or_empty(spark, wh.audit, C.AUDIT_SCHEMA)
    # Both lists hold batch dates only: bounded by the calendar.
    loaded = {r[0] for r in log.where(F.col("estado_final") == C.VALID).select("fecha_proceso").distinct().collect()}
    landed = {r[0] for r in land.files.where("fecha_proceso IS NOT NULL").select("fecha_proceso").distinct().collect()}
    outcomes = dict.fromkeys(sorted(loaded | landed), BLOQUEADO) | dict.fromkeys(loaded, CARGADO)
    for day in sorted(landed - loaded):
        batch = on_dates(land, _one_date(spark, day.isoformat()))
        judged = _process(batch, wh, run_id, C.CORRUPTION_THRESHOLD, keep_parsed=True)
        if judged.verdicts.first()["estado_final"] == C.CORRUPT:
            outcomes[day] = CUARENTENA
            break
        outcomes[day] = CARGADO
    return spark.createDataFrame(list(outcomes.items()), "fecha_proceso date, resultado string").orderBy("fecha_proceso")


def create_warehouse_tables(spark: SparkSession, root: str, warehouse: str | None = None,
                            replace: bool = False, database: str | None = None) -> DataFrame:
    """Create the summary and audit tables if absent, seeded with the historic rows.

    With ``replace`` both are recreated empty. The tables are registered in the session
    catalog (database ``database``) with their one-line descriptions, and the result
    describes their columns as the catalog reports them.
    """
    wh = W.Warehouse(warehouse or fresh_dir(spark, "warehouse"))
    seed_summary = None if replace else summary_history(spark, root)
    seed_audit = None if replace else audit_history(spark, root)
    W.create_table(spark, wh.summary, C.SUMMARY_SCHEMA, C.SUMMARY_PARTITION, seed_summary, replace)
    W.create_table(spark, wh.audit, C.AUDIT_SCHEMA, C.AUDIT_PARTITION, seed_audit, replace)
    database = database or f"claimflow_{uuid.uuid4().hex[:8]}"
    W.register_tables(spark, database, wh)
    return W.describe_tables(spark, database)


def summary_partition_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the accepted dates' product summaries into the summary table; return it whole."""
    wh = _warehouse(spark, root, warehouse)
    land = landing(spark, root)
    judged = judge(land)
    accepted = judged.verdicts.where(F.col("estado_final") == C.VALID).select("fecha_proceso")
    load_accepted(spark, judged, wh, accepted)
    return W.read_or_empty(spark, wh.summary, C.SUMMARY_SCHEMA)


def quarantine_batches(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine every raw row of each rejected date; one row per file of those dates."""
    wh = W.Warehouse(warehouse or fresh_dir(spark, "warehouse"))
    judged = judge(landing(spark, root))
    rejected = judged.verdicts.where(F.col("estado_final") == C.CORRUPT).select("fecha_proceso", "motivo")
    quarantine(judged, wh, rejected)
    files = judged.land.files.join(F.broadcast(rejected), "fecha_proceso")
    counts = judged.stats.select(F.col("archivo").alias("ruta"), "filas")
    return files.join(counts, "ruta", "left").select(
        "fecha_proceso", F.col("ruta").alias("archivo"), "tabla", "motivo",
        F.coalesce(F.col("filas"), F.lit(0)).cast("long").alias("filas"))


def audit_rows(spark: SparkSession, root: str, run_id: str = "audit-run",
               seconds: int = 0) -> DataFrame:
    """The audit record of every landed file, computed without writing anything."""
    land = landing(spark, root)
    stats = Q.file_measures(land.policies, land.claims, land.files)
    verdicts = Q.verdicts(land.files, stats)
    return Q.audit_records(land.files, stats, verdicts, F.lit(run_id), F.lit(seconds))


def route_batches(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per batch date and table, routed whole to proceso or cuarentena."""
    land = landing(spark, root)
    stats = Q.file_measures(land.policies, land.claims, land.files)
    verdicts = Q.verdicts(land.files, stats)
    per_table = stats.groupBy("fecha_proceso", "tabla").agg(F.sum("filas").cast("long").alias("filas"))
    dest = verdicts.select("fecha_proceso", F.when(F.col("estado_final") == C.VALID, F.lit("proceso"))
                           .otherwise(F.lit("cuarentena")).alias("destino"))
    return per_table.join(dest, "fecha_proceso", "left").select(
        "fecha_proceso", "tabla", F.coalesce("destino", F.lit("cuarentena")).alias("destino"), "filas")


def summary_reload_diff(spark: SparkSession, root: str, rel_tol: float = 1e-9) -> DataFrame:
    """How each stored summary row of an accepted date would change on reload."""
    land = landing(spark, root)
    judged = judge(land)
    stored = summary_history(spark, root)
    # Accepted dates that the stored table holds: one row per date.
    accepted = judged.verdicts.where(F.col("estado_final") == C.VALID).select(
        F.col("fecha_proceso").alias("fecha_carga")).join(
        stored.select("fecha_carga").distinct(), "fecha_carga", "left_semi")
    old = stored.join(F.broadcast(accepted), "fecha_carga", "left_semi")
    d = F.broadcast(accepted.withColumnRenamed("fecha_carga", "fecha_proceso"))
    new = S.summary_columns(S.product_summary(
        S.clean_policies(land.policies.join(d, "fecha_proceso", "left_semi")),
        S.clean_claims(land.claims.join(d, "fecha_proceso", "left_semi"))))
    o = old.select("fecha_carga", "producto", *[F.col(m).alias(m + "_antes") for m in S.MEASURES],
                   F.lit(True).alias("_o"))
    n = new.select("fecha_carga", "producto", *[F.col(m).alias(m + "_despues") for m in S.MEASURES],
                   F.lit(True).alias("_n"))
    both = o.join(n, ["fecha_carga", "producto"], "full")

    def same(m: str) -> F.Column:
        a, b = F.col(m + "_antes"), F.col(m + "_despues")
        if m.startswith("numero"):
            return a.eqNullSafe(b)
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))

    equal = None
    for m in S.MEASURES:
        equal = same(m) if equal is None else equal & same(m)
    cambio = (F.when(F.col("_o").isNull(), F.lit("nuevo"))
              .when(F.col("_n").isNull(), F.lit("borrado"))
              .when(equal, F.lit("igual")).otherwise(F.lit("cambiado")))
    return both.select(
        "fecha_carga", "producto", cambio.alias("cambio"),
        "numero_polizas_antes", "numero_polizas_despues",
        "total_monto_reclamado_antes", "total_monto_reclamado_despues")


def _quarantined(spark: SparkSession, root: str, table: str, warehouse: str | None) -> DataFrame:
    wh = W.Warehouse(warehouse or fresh_dir(spark, "warehouse"))
    judged = judge(landing(spark, root))
    rejected = judged.verdicts.where(F.col("estado_final") == C.CORRUPT).select("fecha_proceso", "motivo")
    quarantine(judged, wh, rejected)
    cols = [*C.DATA_COLUMNS[table], "archivo", "motivo"]
    path = wh.quarantine(table)
    if not W.path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in cols) + ", fecha_proceso date")
    return spark.read.parquet(path).select(*cols, "fecha_proceso")


def quarantined_policies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine the rejected dates, then read back the policy rows held there."""
    return _quarantined(spark, root, C.POLICY_TABLE, warehouse)


def quarantined_claims(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine the rejected dates, then read back the claim rows held there."""
    return _quarantined(spark, root, C.CLAIM_TABLE, warehouse)
