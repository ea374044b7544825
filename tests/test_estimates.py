"""Estimating jobs against brute-force exact answers."""

from pyspark.sql import functions as F

from claimflow.plans import quality, reports


def test_full_sample_gives_the_exact_rate_and_same_seed_same_sample(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.fecha_proceso: r.tasa_error for r in quality.quality_score(spark, root).collect()}
    full = {r.fecha_proceso: r.tasa_estimada for r in reports.sampled_error_rate(spark, root, fraction=1.0).collect()}
    assert set(full) == set(exact)
    assert all(abs(full[d] - exact[d]) < 1e-12 for d in exact)
    a = sorted(map(tuple, reports.sampled_error_rate(spark, root, 0.1, seed=3).collect()))
    b = sorted(map(tuple, reports.sampled_error_rate(spark, root, 0.1, seed=3).collect()))
    c = sorted(map(tuple, reports.sampled_error_rate(spark, root, 0.1, seed=4).collect()))
    assert a == b and a != c


def test_sample_size_tracks_the_fraction(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    total = sum(r.filas_polizas + r.filas_siniestros for r in quality.quality_score(spark, root).collect())
    sampled = sum(r.filas_muestra for r in reports.sampled_error_rate(spark, root, 0.2, seed=1).collect())
    assert abs(sampled / total - 0.2) < 0.01


def test_distinct_clients_within_five_percent(spark, data_dir):
    from claimflow.functions import is_blank
    root = f"{data_dir}/sf0.1"
    raw = spark.read.parquet(f"{root}/polizas.parquet")
    exact = {r.producto: r.n for r in raw.where(~is_blank("producto") & ~is_blank("cliente_id")).groupBy(
        "producto").agg(F.count_distinct("cliente_id").alias("n")).collect()}
    est = {r.producto: r.clientes for r in reports.approx_distinct_clients(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    claims = reports.ingest_claim_batches(spark, root).where(F.col("monto_reclamado").isNotNull())
    values = {}
    for r in claims.select("tipo_siniestro", "monto_reclamado").collect():
        values.setdefault(r.tipo_siniestro, []).append(r.monto_reclamado)
    for r in reports.approx_claim_amount_quantiles(spark, root).collect():
        vs = values[r.tipo_siniestro]
        assert r.filas == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in vs if x <= v) / len(vs)
            assert abs(share - q) <= 0.01 + 1 / len(vs), (r.tipo_siniestro, q, share)
