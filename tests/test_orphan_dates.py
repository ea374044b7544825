"""Where the policies of orphan claims were sent, on rows made up for the test."""

import datetime as dt

from claimflow.operators.reports import orphan_resolution, policy_conflicts


def test_nearest_dates_of_a_policy(spark):
    day = lambda n: dt.date(2024, 3, n)
    sent = [("P1", day(1)), ("P1", day(3)), ("P1", day(3)), ("P1", day(7)), ("P1", day(9)), ("P2", day(8)), ("NA", day(1))]
    orphans = [(day(5), "S1", "P1"), (day(5), "S2", "P1"), (day(5), None, "P2"), (day(5), "S4", "P3"), (day(5), "S5", None)]
    got = orphan_resolution(spark.createDataFrame(orphans, "fecha_proceso date, siniestro_id string, poliza_id string"),
                            spark.createDataFrame(sent, "poliza_id string, fecha_proceso date"))
    assert {tuple(r) for r in got.collect()} == {
        (day(5), "S1", "P1", day(3), day(7), "previa"), (day(5), "S2", "P1", day(3), day(7), "previa"),
        (day(5), None, "P2", None, day(8), "tardia"), (day(5), "S4", "P3", None, None, "nunca")}


def test_conflicting_policies(spark):
    day = dt.date(2024, 3, 1)
    rows = [("P1", day, "AUTO", "C1"), ("P1", day, "VIDA", "C1"), ("P1", day, None, ""), ("P2", day, "AUTO", "C1"), ("P2", day, "AUTO", None)]
    got = policy_conflicts(spark.createDataFrame(rows, "poliza_id string, fecha_proceso date, producto string, cliente_id string"))
    assert [tuple(r) for r in got.collect()] == [("P1", 2, 1, 1)]
