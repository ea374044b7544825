"""Learned-score jobs: claim rejection risk and batch anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import to_number
from claimflow.operators import models as ML
from claimflow.operators import quality as Q
from claimflow.operators import state as ST
from claimflow.plans.state import accepted_rows
from claimflow.session import materialize
from claimflow.sources.tables import landing


def _features(spark: SparkSession, root: str) -> DataFrame:
    pol, cla, _ = accepted_rows(spark, root)
    policies = ST.latest_per_key(pol, "poliza_id", ST.POLICY_VALUES)
    claims = ST.latest_per_key(cla, "siniestro_id", ST.CLAIM_VALUES)
    return ML.claim_features(claims, policies)


def claim_rejection_model(spark: SparkSession, root: str) -> DataFrame:
    """Rejection probability of every pending claim, from a model of decided claims."""
    features = materialize(_features(spark, root))
    model = ML.fit_rejection_model(features)
    return ML.score_pending(model, features)


def claim_rejection_auc(spark: SparkSession, root: str) -> float:
    """Held-out area under the ROC curve of the rejection model."""
    return ML.held_out_auc(materialize(_features(spark, root)))


def batch_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each batch's null and amount profile is against earlier batches."""
    land = landing(spark, root)
    nulls = Q.null_profile(land.policies, land.claims, land.files)
    amounts = []
    for table, raw in ((C.POLICY_TABLE, land.policies), (C.CLAIM_TABLE, land.claims)):
        for col in C.AMOUNT_COLUMNS[table]:
            amounts.append(raw.select("fecha_proceso", F.lit(table).alias("tabla"), F.lit(col).alias("columna"),
                                      to_number(col).alias("valor")).where(F.col("valor").isNotNull()))
    money = amounts[0].unionByName(amounts[1]).unionByName(amounts[2])
    return ML.anomaly_scores(ML.batch_profiles(nulls, money))
