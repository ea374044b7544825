"""Reproducible sample policy and claim tables of any size, with injected faults.

Tables are generated with ``spark.range`` and hash-based draws (``functions.draws``), so
generation is spread over tasks with no shuffle and the same parameters give the same rows
however the work is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions.draws import chance, h, padded_id, pick, uniform_int, uuid4

# Faults: sentinel written by the invalid-value fault on each amount column.
INVALID_VALUES = {"suma_asegurada": -100.0, "prima_mensual": -100.0, "monto_reclamado": 0.0}
# Key columns the null fault leaves alone.
PROTECTED = ("poliza_id", "siniestro_id")
ROWS_PER_PARTITION = 1_000_000


def _range(spark: SparkSession, n: int) -> DataFrame:
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=parts).withColumnRenamed("id", "_i")


def inject_faults(df: DataFrame, rate: float, seed: int, row_id: str) -> DataFrame:
    """Damage rows with null and invalid-value faults.

    Each row independently gets one fault attempt with probability ``rate``. The attempt
    picks one of the table's columns and a kind uniformly: *null* empties the cell unless
    it is a key column; *invalid* writes -100 to sum insured or premium and 0 to the claim
    amount, and changes nothing elsewhere. ``row_id`` names the column identifying rows.
    """
    rid = F.col(row_id)
    cols = df.columns
    hit = chance(seed, "fault", rid, rate)
    col_idx = F.pmod(h(seed, "fault:column", rid), F.lit(len(cols)))
    is_null = F.pmod(h(seed, "fault:kind", rid), F.lit(2)) == 0
    out = []
    for j, c in enumerate(cols):
        here = hit & (col_idx == j)
        expr = F.col(c)
        if c not in PROTECTED:
            expr = F.when(here & is_null, F.lit(None).cast(df.schema[c].dataType)).otherwise(expr)
        if c in INVALID_VALUES:
            expr = F.when(here & ~is_null, F.lit(INVALID_VALUES[c])).otherwise(expr)
        out.append(expr.alias(c))
    return df.select(*out)


def policies(spark: SparkSession, n: int, seed: int, as_of, rate: float | None = 0.05) -> DataFrame:
    """Exactly ``n`` policies POL0000001.. with the contract's value domains, then faults.

    ``as_of`` is the reference date start dates count back from. ``rate=None`` skips the
    fault injection.
    """
    i = F.col("_i")
    t = F.lit(as_of).cast("date")
    df = _range(spark, n).select(
        padded_id("POL", i).alias("poliza_id"),
        uuid4(seed, "cliente", i).alias("cliente_id"),
        pick(seed, "producto", i, C.PRODUCTS).alias("producto"),
        uniform_int(seed, "suma", i, 50_000, 1_000_000).cast("double").alias("suma_asegurada"),
        uniform_int(seed, "prima", i, 500, 10_000).cast("double").alias("prima_mensual"),
        F.date_sub(t, uniform_int(seed, "inicio", i, 30, 3650).cast("int")).alias("fecha_inicio"),
        pick(seed, "estado", i, C.POLICY_STATES).alias("estado"),
        pick(seed, "region", i, C.REGIONS).alias("region"),
    )
    return df if rate is None else inject_faults(df, rate, seed, "poliza_id")


def claims(spark: SparkSession, m: int, n_policies: int, seed: int, as_of,
           orphan_rate: float = 0.05, rate: float | None = 0.05) -> DataFrame:
    """Exactly ``m`` claims SIN0000001.. against a generated table of ``n_policies``.

    With probability ``orphan_rate`` a claim names one of the 100 ids after the last
    policy; otherwise a uniformly drawn existing policy id (with replacement), formatted by
    the generated key rule, so no join is needed. Then faults at ``rate``.
    """
    j = F.col("_j")
    t = F.lit(as_of).cast("date")
    orphan = chance(seed, "huerfano", j, orphan_rate)
    policy_no = F.when(orphan, F.lit(n_policies + 1) + F.pmod(h(seed, "huerfano:id", j), F.lit(100))) \
        .otherwise(F.lit(1) + F.pmod(h(seed, "poliza", j), F.lit(max(n_policies, 1))))
    df = _range(spark, m).withColumnRenamed("_i", "_j").select(
        padded_id("SIN", j).alias("siniestro_id"),
        padded_id("POL", policy_no).alias("poliza_id"),
        F.date_sub(t, uniform_int(seed, "fecha", j, 1, 1000).cast("int")).alias("fecha_siniestro"),
        pick(seed, "tipo", j, C.CLAIM_TYPES).alias("tipo_siniestro"),
        uniform_int(seed, "monto", j, 1_000, 500_000).cast("double").alias("monto_reclamado"),
        pick(seed, "estado", j, C.CLAIM_STATES).alias("estado"),
    )
    return df if rate is None else inject_faults(df, rate, seed, "siniestro_id")


def as_csv_text(df: DataFrame) -> DataFrame:
    """Columns as the text a CSV file holds: whole amounts without decimals, ISO dates."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "double":
            c = F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
        elif f.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        out.append(c.alias(f.name))
    return df.select(*out)



def weighted_positions(weights: DataFrame, key: str = "poliza_id", groups: int = 4096) -> DataFrame:
    """Lay the keys out on a line, each as long as its weight: ``key``, ``desde`` and ``hasta`` (excluded).

    Lengths are added up within hashed groups of keys by many tasks, and then over the groups.
    """
    placed = weights.select(F.col(key), F.col("peso").cast("long").alias("peso")).where("peso > 0").withColumn(
        "_g", F.pmod(F.xxhash64(key), F.lit(groups)))
    earlier = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)  # one row per group
    bases = placed.groupBy("_g").agg(F.sum("peso").alias("_n")).select("_g", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    end = F.col("_base") + F.sum("peso").over(Window.partitionBy("_g").orderBy(key))
    return placed.join(F.broadcast(bases), "_g").withColumn("hasta", end).select(key, (F.col("hasta") - F.col("peso")).alias("desde"), "hasta")


def weighted_claims(weights: DataFrame, m: int | None, seed: int, as_of, stretch: int = 100_000) -> DataFrame:
    """Exactly ``m`` claims on policies drawn in proportion to their weights (``poliza_id``, whole ``peso``).

    Each claim draws a place on a line on which every policy is as long as its weight. Places and policies meet in stretches
    of the line, sorted, so a fleet policy with a third of all claims is spread over many tasks. ``m`` is the sum of the
    weights by default. No claim is an orphan or faulty. The same parameters give the same rows.
    """
    spark = weights.sparkSession
    line = weighted_positions(weights)
    total = line.agg(F.max("hasta")).first()[0] or 0
    drawn = claims(spark, (total if m is None else m) if total else 0, 1, seed, as_of, orphan_rate=0.0, rate=None).drop("poliza_id")
    number = F.substring("siniestro_id", 4, 30).cast("long")
    drawn = drawn.withColumn("_lugar", F.pmod(h(seed, "poliza", number), F.lit(max(total, 1))))
    starts = line.withColumn("_tramo", F.explode(F.sequence(
        F.floor(F.col("desde") / stretch), F.floor((F.col("hasta") - 1) / stretch)))).select(
        "_tramo", F.greatest("desde", F.col("_tramo") * stretch).alias("_lugar"), F.col("poliza_id").alias("_poliza"))
    both = drawn.withColumn("_tramo", F.floor(F.col("_lugar") / stretch)).unionByName(starts, allowMissingColumns=True)
    # At the same place the policy's start comes before the draws.
    order = Window.partitionBy("_tramo").orderBy("_lugar", F.asc_nulls_first("siniestro_id"))
    found = both.withColumn("poliza_id", F.last("_poliza", ignorenulls=True).over(order)).where("siniestro_id is not null")
    return found.select("siniestro_id", "poliza_id", "fecha_siniestro", "tipo_siniestro", "monto_reclamado", "estado")
