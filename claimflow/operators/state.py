"""Current-state tables and version histories built from accepted daily rows.

Each key keeps the values of its latest batch date; when one date holds several different
rows for the key, the greatest by the listed value columns (compared in order, nulls
lowest) wins. This is a single ``max`` over a struct that starts with the batch date, so
it runs as one hash aggregate with map-side partial aggregation: a key re-sent many
times costs one partial row per task, never a sort of all its rows.

Merging is idempotent: a merge takes the rows of batch dates not yet merged (the ledger
of merged dates is part of the state), so an older batch loaded later can never overwrite
a newer version and re-merging a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLICY_VALUES = ["estado", "prima_mensual", "suma_asegurada", "cliente_id", "producto",
                 "fecha_inicio", "region", "canal"]
POLICY_HISTORY_VALUES = ["cliente_id", "producto", "suma_asegurada", "prima_mensual",
                         "fecha_inicio", "estado", "region"]
CLAIM_VALUES = ["estado", "monto_reclamado", "poliza_id", "fecha_siniestro", "tipo_siniestro"]

POLICY_STATE_COLUMNS = ["poliza_id", "cliente_id", "producto", "suma_asegurada", "prima_mensual",
                        "fecha_inicio", "estado", "region", "canal", "fecha_proceso", "envios"]
CLAIM_STATE_COLUMNS = ["siniestro_id", "poliza_id", "fecha_siniestro", "tipo_siniestro",
                       "monto_reclamado", "estado", "fecha_proceso", "envios"]


def _winner(values: list[str]) -> F.Column:
    return F.max(F.struct(F.col("fecha_proceso"), *[F.col(c) for c in values])).alias("_w")


def latest_per_key(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key: its latest batch date's greatest row, the row count and first date."""
    agg = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        _winner(values), F.count(F.lit(1)).alias("envios"),
        F.min("fecha_proceso").alias("primera"))
    return agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in values],
                      F.col("_w.fecha_proceso").alias("fecha_proceso"), "envios", "primera")


def per_key_and_date(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key and batch date, chosen as in ``latest_per_key`` within the date, and the row count."""
    agg = rows.where(F.col(key).isNotNull()).groupBy(key, "fecha_proceso").agg(
        F.max(F.struct(*[F.col(c) for c in values])).alias("_w"), F.count(F.lit(1)).alias("envios"))
    return agg.select(key, "fecha_proceso", *[F.col(f"_w.{c}").alias(c) for c in values], "envios")


def combine(states: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One current-state row per key from several, which hold different batch dates."""
    merged = states.groupBy(key).agg(
        _winner(values), F.sum("envios").cast("long").alias("envios"),
        F.min("primera").alias("primera"))
    return merged.select(key, *[F.col(f"_w.{c}").alias(c) for c in values],
                         F.col("_w.fecha_proceso").alias("fecha_proceso"), "envios", "primera")


def merge_state(state: DataFrame, merged_dates: DataFrame, rows: DataFrame, key: str,
                values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge new typed rows into a current-state table.

    ``state`` has the key, ``values``, ``fecha_proceso``, ``envios`` and ``primera``;
    ``merged_dates`` lists the batch dates already merged. Rows of already merged dates are
    ignored. Returns the new state and the new ledger of merged dates.
    """
    # The ledger holds one row per batch date: bounded by the calendar.
    fresh = rows.join(F.broadcast(merged_dates.select("fecha_proceso")), "fecha_proceso", "left_anti")
    incoming = latest_per_key(fresh, key, values)
    new_state = combine(state.select(*incoming.columns).unionByName(incoming), key, values)
    ledger = merged_dates.select("fecha_proceso").unionByName(
        fresh.select("fecha_proceso").distinct()).distinct()
    return new_state, ledger


def versions(daily: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Version history: a new version whenever values change between consecutive dates.

    ``daily`` holds one row per key and batch date. Equal values (null equals null) on
    consecutive dates form one version; a return to earlier values is a new version. The
    window runs per key over at most one row per batch date.
    """
    # One order serves every step, so the rows are sorted once.
    w = Window.partitionBy(key).orderBy("fecha_proceso")
    cur = F.struct(*[F.col(c) for c in values])
    # Before the first date there is no struct, which differs from one that holds only nulls.
    starts = daily.withColumn("_antes", F.lag(cur).over(w)).where(~F.col("_antes").eqNullSafe(cur))
    return starts.select(
        key, F.row_number().over(w).alias("version"), F.col("fecha_proceso").alias("valido_desde"),
        F.lead("fecha_proceso").over(w).alias("valido_hasta"), *values)


def transitions(daily: DataFrame, key: str, value: str) -> DataFrame:
    """Counts of (previous, next) value pairs between consecutive dates where they differ."""
    w = Window.partitionBy(key).orderBy("fecha_proceso")
    paired = daily.select(key, F.lag(value).over(w).alias("desde"), F.col(value).alias("hasta"),
                          F.lag("fecha_proceso").over(w).alias("_antes"))
    changed = paired.where(F.col("_antes").isNotNull() & ~F.col("desde").eqNullSafe(F.col("hasta")))
    return changed.groupBy("desde", "hasta").agg(F.count(F.lit(1)).alias("transiciones"))
