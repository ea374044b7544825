"""Learned scores: held-out accuracy of the rejection model, anomaly ranking."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import models as ML
from claimflow.plans import models


def test_rejection_model_beats_chance_on_held_out_claims(spark, data_dir):
    assert models.claim_rejection_auc(spark, f"{data_dir}/sf0.01") > 0.6


def test_every_pending_claim_is_scored(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    scored = models.claim_rejection_model(spark, root)
    probs = [r.prob_rechazo for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    assert scored.select("siniestro_id").distinct().count() == len(probs)


def test_anomaly_score_flags_the_batch_whose_column_went_blank(spark):
    day0 = dt.date(2024, 3, 1)
    rows = []
    for i in range(20):
        d = day0 + dt.timedelta(days=i)
        share = 0.9 if i == 15 else 0.01 + 0.002 * (i % 3)
        rows.append((d, "polizas", "prima_mensual", 1000, int(1000 * share)))
        rows.append((d, "polizas", "region", 1000, 10 + i % 4))
    nulls = spark.createDataFrame(rows, "fecha_proceso date, tabla string, columna string, filas long, nulos long")
    amounts = spark.createDataFrame([(day0, "polizas", "prima_mensual", 100.0)],
                                    "fecha_proceso date, tabla string, columna string, valor double")
    scores = ML.anomaly_scores(ML.batch_profiles(nulls, amounts)).orderBy(F.col("puntaje").desc()).collect()
    assert scores[0].fecha_proceso == day0 + dt.timedelta(days=15)
    assert scores[0].rasgo == "nulos:prima_mensual"
    assert len(scores) == 20 and sum(r.puntaje is None for r in scores) == 5
