"""The daily flow over a landing folder: routing, idempotent loads, audit and resume."""

import pytest
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.plans import flow
from claimflow.sources.warehouse import Warehouse, read_or_empty
from tests.builders import F2_CLAIM, F2_POLICY, build


def _table(spark, path, schema):
    return sorted(tuple(r) for r in read_or_empty(spark, path, schema).collect())


def test_backfill_loads_valid_dates_and_quarantines_the_rest(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    audit = flow.backfill_flow(spark, root, warehouse=scratch, run_id="r1")
    rows = audit.collect()
    assert {r.proceso_id for r in rows} == {"r1"}
    bad = {r.fecha_proceso for r in rows if r.estado_final == C.CORRUPT}
    wh = Warehouse(scratch)
    quarantined = spark.read.parquet(wh.quarantine(C.POLICY_TABLE)).select("fecha_proceso").distinct()
    assert {r[0] for r in quarantined.collect()} <= bad
    summary = _table(spark, wh.summary, C.SUMMARY_SCHEMA)
    expected = sorted(tuple(r) for r in flow.summary_partition_load(
        spark, root, warehouse=f"{scratch}-b").collect())
    assert summary == expected


def test_rerun_of_a_date_changes_only_the_audit_log(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    day = flow.latest_batch_date(spark, root)
    flow.daily_flow(spark, root, day, warehouse=scratch, run_id="a")
    wh = Warehouse(scratch)
    before = _table(spark, wh.summary, C.SUMMARY_SCHEMA)
    flow.daily_flow(spark, root, day, warehouse=scratch, run_id="b")
    assert _table(spark, wh.summary, C.SUMMARY_SCHEMA) == before
    audit = read_or_empty(spark, wh.audit, C.AUDIT_SCHEMA)
    per_run = {r.proceso_id: r[1] for r in audit.groupBy("proceso_id").count().collect()}
    assert per_run["a"] == per_run["b"] == 2


def test_backfill_equals_daily_runs_combined(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    all_at_once = flow.backfill_flow(spark, root, warehouse=f"{scratch}/one", run_id="x")
    days = sorted({r.fecha_proceso for r in all_at_once.collect()})[:5]
    for d in days:
        flow.daily_flow(spark, root, d.isoformat(), warehouse=f"{scratch}/many", run_id="x")
    one = all_at_once.where(F.col("fecha_proceso").isin(days)).drop("tiempo_ejecucion_seg")
    many = read_or_empty(spark, f"{scratch}/many/{C.AUDIT_TABLE}", C.AUDIT_SCHEMA).drop("tiempo_ejecucion_seg")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_resume_skips_finished_dates(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = flow.resume_after_stop(spark, root, warehouse=scratch, run_id="resume-1")
    assert first.count() > 0
    again = flow.resume_after_stop(spark, root, warehouse=scratch, run_id="resume-2")
    assert again.count() == 0


def test_sequential_backfill_blocks_after_first_rejection(spark, data_dir, scratch):
    out = flow.sequential_backfill(spark, f"{data_dir}/sf0.001", warehouse=scratch).orderBy("fecha_proceso")
    results = [r.resultado for r in out.collect()]
    k = results.index(flow.CUARENTENA)
    assert set(results[:k]) == {flow.CARGADO} and set(results[k + 1:]) <= {flow.BLOQUEADO}


def _landed(spark, path, amount):
    """Write a landing of two dates; the first date's premium is ``amount``."""
    for day, premium in (("2024-03-01", amount), ("2024-03-02", "100")):
        land = build(spark, [{**F2_POLICY, "prima_mensual": premium}], [F2_CLAIM], day)
        for name, rows in (("polizas", land.policies), ("siniestros", land.claims), ("archivos", land.files)):
            rows.drop("fecha_proceso").write.mode("append").parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], C.SUMMARY_SCHEMA).write.parquet(f"{path}/resumen_historico.parquet")


def test_an_accepted_date_leaves_the_quarantine(spark, scratch):
    _landed(spark, f"{scratch}/bad", "abc")
    _landed(spark, f"{scratch}/good", "100")
    wh = Warehouse(f"{scratch}/wh")
    held = lambda table: spark.read.parquet(wh.quarantine(table)).count()
    flow.backfill_flow(spark, f"{scratch}/bad", warehouse=f"{scratch}/wh")
    assert (held(C.POLICY_TABLE), held(C.CLAIM_TABLE)) == (1, 1)
    flow.backfill_flow(spark, f"{scratch}/good", warehouse=f"{scratch}/wh")
    assert (held(C.POLICY_TABLE), held(C.CLAIM_TABLE)) == (0, 0)


def test_sequential_rerun_continues_at_the_cleared_date(spark, scratch):
    _landed(spark, f"{scratch}/bad", "abc")
    _landed(spark, f"{scratch}/good", "100")
    run = lambda name: [r.resultado for r in flow.sequential_backfill(spark, f"{scratch}/{name}", f"{scratch}/wh").collect()]
    assert run("bad") == [flow.CUARENTENA, flow.BLOQUEADO]
    assert run("good") == run("good") == [flow.CARGADO, flow.CARGADO]
    audit = read_or_empty(spark, Warehouse(f"{scratch}/wh").audit, C.AUDIT_SCHEMA)
    counts = {(str(r.fecha_proceso), r.estado_final): r["count"] for r in audit.groupBy("fecha_proceso", "estado_final").count().collect()}
    assert counts == {("2024-03-01", C.CORRUPT): 2, ("2024-03-01", C.VALID): 2, ("2024-03-02", C.VALID): 2}


def test_create_tables_keeps_rows_unless_replaced(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    described = flow.create_warehouse_tables(spark, root, warehouse=scratch, database="cf_keep")
    parts = {(r.tabla, r.columna) for r in described.collect() if r.particion}
    assert parts == {(C.SUMMARY_TABLE, "fecha_carga"), (C.AUDIT_TABLE, "fecha_proceso")}
    wh = Warehouse(scratch)
    n = read_or_empty(spark, wh.summary, C.SUMMARY_SCHEMA).count()
    assert n == spark.read.parquet(f"{root}/resumen_historico.parquet").count()
    flow.create_warehouse_tables(spark, root, warehouse=scratch, database="cf_keep")
    assert read_or_empty(spark, wh.summary, C.SUMMARY_SCHEMA).count() == n
    assert spark.sql(f"SELECT count(*) FROM cf_keep.{C.SUMMARY_TABLE}").first()[0] == n
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED cf_keep.{C.SUMMARY_TABLE}").collect()
               if r.col_name == "Comment"]
    assert comment and comment[0].data_type == C.SUMMARY_DESCRIPTION
    flow.create_warehouse_tables(spark, root, warehouse=scratch, replace=True, database="cf_keep")
    assert read_or_empty(spark, wh.summary, C.SUMMARY_SCHEMA).count() == 0
    assert read_or_empty(spark, wh.audit, C.AUDIT_SCHEMA).count() == 0


def test_sequential_backfill_reads_no_blocked_date(spark, scratch):
    _landed(spark, f"{scratch}/bad", "abc")
    # The blocked date's row can't be read as a batch: any step that touched it would fail.
    trap = F.when(F.col("archivo").contains("20240302"), F.raise_error(F.lit("blocked"))).otherwise(F.col("prima_mensual"))
    real = flow.landing(spark, f"{scratch}/bad")
    land = flow.Landing(real.policies.withColumn("prima_mensual", trap.cast("string")), real.claims, real.files)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(flow, "landing", lambda *_: land)
        out = flow.sequential_backfill(spark, f"{scratch}/bad", f"{scratch}/wh").collect()
    assert [r.resultado for r in out] == [flow.CUARENTENA, flow.BLOQUEADO]
