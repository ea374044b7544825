"""Generated tables: exact sizes, domains, reproducibility and fault rates."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators import synth as G
from claimflow.sources import csvfiles

T0 = dt.date(2024, 4, 29)


def test_policies_shape_domains_and_bounds(spark):
    n = 20_000
    df = G.policies(spark, n, seed=7, as_of=T0, rate=None).cache()
    assert df.columns == C.POLICY_REQUIRED
    assert df.count() == n and df.select("poliza_id").distinct().count() == n
    first = df.orderBy("poliza_id").first()
    assert first.poliza_id == "POL0000001"
    assert df.where(~F.col("cliente_id").rlike(
        "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    stats = df.agg(F.min("suma_asegurada"), F.max("suma_asegurada"), F.avg("suma_asegurada"),
                   F.min("prima_mensual"), F.max("prima_mensual"), F.avg("prima_mensual"),
                   F.min(F.datediff(F.lit(T0), "fecha_inicio")), F.max(F.datediff(F.lit(T0), "fecha_inicio"))).first()
    assert stats[0] >= 50_000 and stats[1] <= 1_000_000 and abs(stats[2] / 525_000 - 1) < 0.02
    assert stats[3] >= 500 and stats[4] <= 10_000 and abs(stats[5] / 5_250 - 1) < 0.02
    assert stats[6] >= 30 and stats[7] <= 3650
    for col, values in (("producto", C.PRODUCTS), ("estado", C.POLICY_STATES), ("region", C.REGIONS)):
        shares = {r[0]: r[1] / n for r in df.groupBy(col).count().collect()}
        assert set(shares) == set(values)
        assert all(abs(s - 1 / len(values)) < 0.02 for s in shares.values())


def test_same_rows_whatever_the_partitioning(spark):
    a = G.policies(spark, 5_000, seed=3, as_of=T0).collect()
    b = G.policies(spark, 5_000, seed=3, as_of=T0).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(G.policies(spark, 5_000, seed=4, as_of=T0).collect()) != sorted(a)


def test_fault_rates_match_expectation(spark):
    n, rate = 40_000, 0.05
    clean = G.policies(spark, n, seed=11, as_of=T0, rate=None)
    hurt = G.inject_faults(clean, rate, 11, "poliza_id")
    joined = clean.alias("a").join(hurt.alias("b"), "poliza_id")
    diffs = sum((~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("int") for c in C.POLICY_REQUIRED[1:])
    per_row = joined.select(diffs.alias("d")).groupBy("d").count().collect()
    counts = {r.d: r[1] for r in per_row}
    assert set(counts) <= {0, 1}
    assert abs(counts.get(1, 0) / n / (rate * 9 / 16) - 1) < 0.2
    assert hurt.where(F.col("poliza_id").isNull()).count() == 0
    assert hurt.where(F.col("suma_asegurada") == -100).count() > 0


def test_claims_orphans_and_faults(spark):
    n, m = 10_000, 20_000
    df = G.claims(spark, m, n, seed=5, as_of=T0, rate=None).cache()
    assert df.columns == C.CLAIM_REQUIRED and df.count() == m
    ids = F.regexp_extract("poliza_id", r"^POL(\d+)$", 1).cast("long")
    orphan_share = df.where(ids > n).count() / m
    assert abs(orphan_share - 0.05) < 0.01
    assert df.where((ids < 1) | (ids > n + 100)).count() == 0
    hurt = G.inject_faults(df, 0.05, 5, "siniestro_id")
    changed = df.alias("a").join(hurt.alias("b"), "siniestro_id").where(
        sum((~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("int") for c in C.CLAIM_REQUIRED[1:]) > 0).count()
    assert abs(changed / m / (0.05 * 5 / 12) - 1) < 0.2
    assert hurt.where(F.col("monto_reclamado") == 0).count() > 0


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    # Made-up values for the test: a quoted comma in a client id and a single-space region.
    rows = [("P01", 'x "y", z', "AUTO", "1000", "100", "2023-01-01", "ACTIVA", " ", None)]
    cols = C.POLICY_COLUMNS
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    csvfiles.write_csv(df, f"{scratch}/polizas_20240301.csv")
    back = csvfiles.read_csv_text(spark, f"{scratch}/polizas_20240301.csv")
    got = back.select(*cols).collect()
    assert [tuple(r) for r in got] == rows


def test_files_with_different_header_orders_bind_by_name(spark, scratch):
    a = f"{scratch}/a/siniestros_20240301.csv"
    b = f"{scratch}/b/siniestros_20240331.csv"
    import os
    os.makedirs(os.path.dirname(a))
    os.makedirs(os.path.dirname(b))
    with open(a, "w") as f:
        f.write("siniestro_id,poliza_id,fecha_siniestro,tipo_siniestro,monto_reclamado,estado\n"
                "S01,P01,2024-02-01,ROBO,500,PENDIENTE\n")
    with open(b, "w") as f:
        f.write("siniestro_id,fecha_siniestro,poliza_id,monto_reclamado,tipo_siniestro,estado\n"
                "S02,2024-03-01,P02,700,CHOQUE,APROBADO\n")
    groups = {tuple(open(p).readline().strip().split(",")): [p] for p in (a, b)}
    df = csvfiles.read_by_header(spark, groups, C.CLAIM_COLUMNS)
    got = sorted((r.siniestro_id, r.poliza_id, r.monto_reclamado, r.tipo_siniestro) for r in df.collect())
    assert got == [("S01", "P01", "500", "ROBO"), ("S02", "P02", "700", "CHOQUE")]
