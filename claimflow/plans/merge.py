"""Stored current-state tables and policy history that take in accepted batches as they come.

Each merge writes the tables anew under its own name and then adds its rows to the merge log. The log's last
merge names the tables that count, so a merge that breaks off changes nothing. Dates in the log are never merged
again. The order of merges doesn't matter: an older batch never overwrites newer values, and the history of the
policies it names is built again from their values on each date.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators import state as ST
from claimflow.plans.state import accepted_rows
from claimflow.session import fresh_dir, materialize
from claimflow.sources.warehouse import read_or_empty

LOG = ["fecha_proceso", "tabla", "altas", "cambios", "iguales", "total"]
LOG_SCHEMA = "mezcla long, nombre string, fecha_proceso date, tabla string, altas long, cambios long, iguales long, total long"
STATE = {C.POLICY_TABLE: ("poliza_id", ST.POLICY_VALUES), C.CLAIM_TABLE: ("siniestro_id", ST.CLAIM_VALUES)}


def _log(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/mezclas", spark.createDataFrame([], LOG_SCHEMA).schema)


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """A stored table (``polizas``, ``siniestros`` or ``historia``) after the last merge; None before the first."""
    last = _log(spark, store).agg(F.max_by("nombre", "mezcla")).first()[0]
    return spark.read.parquet(f"{store}/{table}/{last}") if last else None


def _changes(daily: DataFrame, old: DataFrame | None, key: str, values: list[str]) -> DataFrame:
    """Per date: keys that are new to the table, changed, or the same as the table has them before the date's merge."""
    cols = [key, "fecha_proceso", *values]
    rows, order = daily.select(*cols, F.lit(1).alias("_nuevo")), ["fecha_proceso"]
    if old is not None:
        order = ["_nuevo", *order]
        touched = old.join(daily.select(key).distinct(), key, "left_semi")
        rows = rows.unionByName(touched.select(*cols, F.lit(0).alias("_nuevo")))
    # At most one row per key and date, so a window holds no more rows than there are dates.
    before = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    held = F.max(F.struct("fecha_proceso", F.struct(*values).alias("v"))).over(before)
    seen = rows.select("fecha_proceso", "_nuevo", F.struct(*values).alias("v"), held.alias("_tabla")).where("_nuevo = 1")
    known, same = F.col("_tabla").isNotNull(), F.col("_tabla.v").eqNullSafe(F.col("v"))
    return seen.groupBy("fecha_proceso").agg(
        F.count_if(~known).alias("altas"), F.count_if(known & ~same).alias("cambios"), F.count_if(known & same).alias("iguales"))


def merge_batches(policies: DataFrame, claims: DataFrame, dates: DataFrame, store: str) -> DataFrame:
    """Merge typed rows of the accepted ``dates`` that the tables under ``store`` lack; return the whole merge log."""
    spark = dates.sparkSession
    log = materialize(_log(spark, store))
    merged = log.select("fecha_proceso").distinct()
    # Dates are bounded by the calendar, here and below.
    todo = materialize(dates.select("fecha_proceso").join(merged, "fecha_proceso", "left_anti"))
    if todo.isEmpty():
        return log.select(LOG)
    number, name = (log.agg(F.max("mezcla")).first()[0] or 0) + 1, uuid.uuid4().hex
    entries, days = [], {}
    for table, rows in ((C.POLICY_TABLE, policies), (C.CLAIM_TABLE, claims)):
        key, values = STATE[table]
        new = rows.join(F.broadcast(todo), "fecha_proceso", "left_semi")
        old = read_stored(spark, store, table)
        # The raw rows are read once; all else comes from their values per key and date.
        ST.per_key_and_date(new, key, values).write.parquet(f"{store}/{table}_por_fecha/{name}")
        # Dealt out and sorted by key once, for the state, the changes and the history; kept on the executors' disks.
        daily = days[table] = (spark.read.parquet(f"{store}/{table}_por_fecha/{name}").repartition(key)
                               .sortWithinPartitions(key, "fecha_proceso").persist(StorageLevel.DISK_ONLY))
        daily.count()
        states = daily.withColumn("primera", F.col("fecha_proceso"))
        if old is not None:
            states = states.unionByName(old)
        ST.combine(states, key, values).write.parquet(f"{store}/{table}/{name}")
        counts = todo.join(_changes(daily, old, key, values), "fecha_proceso", "left").na.fill(0)
        size = old.count() if old is not None else 0
        total = F.sum("altas").over(Window.orderBy("fecha_proceso")) + F.lit(size)
        entries.append(counts.select(F.lit(number).cast("long").alias("mezcla"), F.lit(name).alias("nombre"), "fecha_proceso",
                                     F.lit(table).alias("tabla"), "altas", "cambios", "iguales", total.alias("total")))
    _merge_history(spark, store, days[C.POLICY_TABLE], [r[0] for r in log.select("nombre").distinct().collect()], name)
    entries[0].unionByName(entries[1]).coalesce(1).write.mode("append").parquet(f"{store}/mezclas")
    for daily in days.values():
        daily.unpersist()
    return _log(spark, store).select(LOG)


def _merge_history(spark: SparkSession, store: str, daily: DataFrame, earlier: list[str], name: str) -> None:
    """Write the policy history after a merge: policies without new rows keep their versions."""
    key, folder = "poliza_id", f"{store}/{C.POLICY_TABLE}_por_fecha"
    old = read_stored(spark, store, "historia")
    if old is None:
        history = ST.versions(daily, key, ST.POLICY_HISTORY_VALUES)
    else:
        touched = daily.select(key).distinct()
        cols = [key, "fecha_proceso", *ST.POLICY_HISTORY_VALUES]
        every = daily.select(cols).unionByName(spark.read.parquet(*[f"{folder}/{n}" for n in earlier]).select(cols))
        history = ST.versions(every.join(touched, key, "left_semi"), key, ST.POLICY_HISTORY_VALUES)
        history = history.unionByName(old.join(touched, key, "left_anti"))
    history.write.parquet(f"{store}/historia/{name}")


def merge_daily_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the stored tables up to date with all accepted batches; return what each date changed."""
    policies, claims, dates = accepted_rows(spark, root)
    return merge_batches(policies, claims, dates, store or fresh_dir(spark, "state"))
