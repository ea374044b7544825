"""Merging accepted batches into stored tables, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.plans.merge import merge_batches, read_stored

D1, D2, D3 = (dt.date(2024, 3, day) for day in (1, 2, 3))


def _policy(day, key, state, premium):
    return (day, key, "C1", "AUTO", 1000.0, premium, dt.date(2023, 1, 1), state, "CDMX", None, "x.csv")


def _merge(spark, store, *days):
    policies = spark.createDataFrame([
        _policy(D1, "P1", "ACTIVA", 10.0), _policy(D1, "P2", "ACTIVA", 5.0), _policy(D2, "P1", "CANCELADA", 10.0),
        _policy(D3, "P1", "ACTIVA", 10.0), _policy(D3, "P2", "ACTIVA", 5.0), _policy(D3, None, "ACTIVA", 5.0)],
        C.POLICY_TYPED_SCHEMA)
    claims = spark.createDataFrame([(D2, "S1", "P1", D1, "ROBO", 7.0, "PENDIENTE", "y.csv")], C.CLAIM_TYPED_SCHEMA)
    dates = spark.createDataFrame([(d,) for d in days], "fecha_proceso date")
    return {tuple(r) for r in merge_batches(policies, claims, dates, store).collect()}


def _tables(spark, store):
    state = {(r.poliza_id, r.estado, r.fecha_proceso, r.envios) for r in read_stored(spark, store, "polizas").collect()}
    history = {(r.poliza_id, r.version, r.valido_desde, r.valido_hasta, r.estado)
               for r in read_stored(spark, store, "historia").collect()}
    return state, history


STATE = {("P1", "ACTIVA", D3, 3), ("P2", "ACTIVA", D3, 2)}
HISTORY = {("P1", 1, D1, D2, "ACTIVA"), ("P1", 2, D2, D3, "CANCELADA"), ("P1", 3, D3, None, "ACTIVA"),
           ("P2", 1, D1, None, "ACTIVA")}


def test_merge_day_by_day(spark, scratch):
    _merge(spark, scratch, D1)
    assert _tables(spark, scratch)[1] == {("P1", 1, D1, None, "ACTIVA"), ("P2", 1, D1, None, "ACTIVA")}
    _merge(spark, scratch, D2)
    log = _merge(spark, scratch, D3)
    assert log == {
        (D1, "polizas", 2, 0, 0, 2), (D2, "polizas", 0, 1, 0, 2), (D3, "polizas", 0, 1, 1, 2),
        (D1, "siniestros", 0, 0, 0, 0), (D2, "siniestros", 1, 0, 0, 1), (D3, "siniestros", 0, 0, 0, 1)}
    assert _tables(spark, scratch) == (STATE, HISTORY)
    assert _merge(spark, scratch, D1, D3) == log
    assert _tables(spark, scratch) == (STATE, HISTORY)


def test_older_batch_merged_later(spark, scratch):
    _merge(spark, scratch, D1, D3)
    _merge(spark, scratch, D2)
    assert _tables(spark, scratch) == (STATE, HISTORY)


def test_a_merge_reads_the_rows_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def seen(key):
        read.add(1)
        return key
    policies = spark.createDataFrame([_policy(D1, f"P{i}", "ACTIVA", 10.0) for i in range(5)], C.POLICY_TYPED_SCHEMA)
    counted = policies.withColumn("poliza_id", F.udf(seen, "string").asNondeterministic()("poliza_id"))
    dates = spark.createDataFrame([(D1,)], "fecha_proceso date")
    merge_batches(counted, spark.createDataFrame([], C.CLAIM_TYPED_SCHEMA), dates, scratch)
    assert read.value == 5
