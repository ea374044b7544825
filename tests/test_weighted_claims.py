import datetime as dt
from collections import Counter

from claimflow.operators.synth import weighted_claims

DAY = dt.date(2024, 3, 1)


def test_claims_follow_the_weights(spark):
    weights = spark.createDataFrame([(f"P{i}", 1) for i in range(3000)] + [("FLEET", 3000), ("NONE", 0)], "poliza_id string, peso long")
    rows = weighted_claims(weights.repartition(5), 20_000, 1, DAY, stretch=700).collect()
    counts = Counter(r.poliza_id for r in rows)
    assert len({r.siniestro_id for r in rows}) == len(rows) == 20_000
    assert abs(counts["FLEET"] - 10_000) < 500 and counts["NONE"] == 0 and None not in counts
    assert abs(sum(n for p, n in counts.items() if p != "FLEET") - 10_000) < 500 and len(counts) > 2800
    again = weighted_claims(weights.repartition(2), 20_000, 1, DAY, stretch=700).collect()
    assert sorted(rows) == sorted(again)


def test_the_weights_say_how_many_by_default(spark):
    weights = spark.createDataFrame([("A", 3), ("B", 4)], "poliza_id string, peso long")
    assert weighted_claims(weights, None, 1, DAY).count() == 7
    assert weighted_claims(weights.where("false"), 5, 1, DAY).count() == 0
