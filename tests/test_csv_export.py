"""Exported CSV files hold the ingested rows, on a landing made up for the test."""

from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators.ingest import typed_policies
from claimflow.plans.generation import batch_csv_export
from claimflow.sources.csvfiles import read_csv_text
from tests.builders import F2_CLAIM, F2_POLICY, build, pol_path


def test_export_reads_back_the_same(spark, scratch):
    odd = F2_POLICY | {"cliente_id": ' a, "b" ', "region": " ", "prima_mensual": "NaN", "archivo": pol_path("2024-03-02")}
    land = build(spark, [F2_POLICY, F2_POLICY, odd], [F2_CLAIM])
    land.policies.drop("fecha_proceso").write.parquet(f"{scratch}/polizas.parquet")
    land.claims.drop("fecha_proceso").write.parquet(f"{scratch}/siniestros.parquet")
    for _ in range(2):  # the second export replaces the first
        got = {(r.fecha_proceso.day, r.tabla): (r.ruta, r.filas) for r in batch_csv_export(spark, scratch, f"{scratch}/out").collect()}
        assert got == {
            (1, "polizas"): ("salida/fecha_proceso=2024-03-01/polizas.csv", 2),
            (1, "siniestros"): ("salida/fecha_proceso=2024-03-01/siniestros.csv", 1),
            (2, "polizas"): ("salida/fecha_proceso=2024-03-02/polizas.csv", 1)}
        wanted = typed_policies(land.policies.drop("fecha_proceso")).drop("archivo")
        for day in ("2024-03-01", "2024-03-02"):
            back = typed_policies(read_csv_text(spark, f"{scratch}/out/salida/fecha_proceso={day}/polizas.csv")).drop("archivo")
            assert sorted(map(str, back.collect())) == sorted(map(str, wanted.where(F.col("fecha_proceso") == day).collect()))
        empty = read_csv_text(spark, f"{scratch}/out/salida/fecha_proceso=2024-03-02/siniestros.csv")
        assert empty.columns[:-1] == C.CLAIM_COLUMNS and empty.isEmpty()
