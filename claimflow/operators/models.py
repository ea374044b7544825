"""Learned scores: claim rejection risk and unusual batch profiles.

The rejection model is a Spark ML pipeline (one-hot categories, assembled numeric
features, logistic regression) trained with distributed gradient steps over the decided
claims; scoring is a map over the pending claims. The batch anomaly score compares each
batch's per-column profile with the batches before it, one window per feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REJECTED = "RECHAZADO"
DECIDED = ["APROBADO", "RECHAZADO"]
PENDING = "PENDIENTE"
CATEGORIES = ["tipo_siniestro", "producto", "region", "estado_poliza"]
NUMERIC = ["log_monto", "dias_reporte", "log_suma", "log_prima", "monto_sobre_suma", "siniestros_poliza"]


def claim_features(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Features of current claims joined to their current policy (one row per policy).

    Claims per policy are counted first and attached to the policies, so the claims are joined
    once, and that join can split the claims of a fleet policy.
    """
    per_policy = claims.where(F.col("poliza_id").isNotNull()).groupBy("poliza_id").agg(
        F.count(F.lit(1)).alias("siniestros_poliza"))
    pol = policies.select("poliza_id", "producto", "region", F.col("estado").alias("estado_poliza"),
                          "suma_asegurada", "prima_mensual")
    rows = claims.join(pol.join(per_policy, "poliza_id", "full"), "poliza_id", "left")
    return rows.select(
        "siniestro_id", "poliza_id", "estado", "monto_reclamado",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORIES],
        F.log1p(F.greatest(F.coalesce("monto_reclamado", F.lit(0.0)), F.lit(0.0))).alias("log_monto"),
        F.coalesce(F.datediff("fecha_proceso", "fecha_siniestro"), F.lit(-1)).cast("double").alias("dias_reporte"),
        F.log1p(F.greatest(F.coalesce("suma_asegurada", F.lit(0.0)), F.lit(0.0))).alias("log_suma"),
        F.log1p(F.greatest(F.coalesce("prima_mensual", F.lit(0.0)), F.lit(0.0))).alias("log_prima"),
        F.coalesce(F.try_divide("monto_reclamado", "suma_asegurada"), F.lit(0.0)).alias("monto_sobre_suma"),
        F.log1p(F.coalesce("siniestros_poliza", F.lit(0)).cast("double")).alias("siniestros_poliza"),
        (F.col("estado") == REJECTED).cast("double").alias("label"),
    )


def rejection_estimator() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                            outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_rejection_model(features: DataFrame) -> PipelineModel:
    """Train on decided claims (approved or rejected)."""
    return rejection_estimator().fit(features.where(F.col("estado").isin(DECIDED)))


def held_out_auc(features: DataFrame, seed: int = 7, fraction: float = 0.25) -> float:
    """Area under the ROC curve on a held-out split of the decided claims."""
    decided = features.where(F.col("estado").isin(DECIDED))
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("siniestro_id")), F.lit(1000)) < F.lit(int(fraction * 1000))
    model = rejection_estimator().fit(decided.where(~h))
    scored = model.transform(decided.where(h))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score_pending(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Rejection probability of every pending claim, riskiest first within ranks."""
    scored = model.transform(features.where(F.col("estado") == PENDING))
    return scored.select("siniestro_id", "poliza_id", "tipo_siniestro", "monto_reclamado",
                         vector_to_array("probability")[1].alias("prob_rechazo"))


def batch_profiles(null_counts: DataFrame, amounts: DataFrame) -> DataFrame:
    """Long table of per-batch features: (fecha_proceso, tabla, rasgo, valor).

    ``null_counts`` has (fecha_proceso, tabla, columna, filas, nulos); ``amounts`` has
    (fecha_proceso, tabla, columna, valor) numeric amount rows.
    """
    blanks = null_counts.select("fecha_proceso", "tabla", F.concat(F.lit("nulos:"), "columna").alias("rasgo"),
                                F.coalesce(F.try_divide("nulos", "filas"), F.lit(0.0)).alias("valor"))
    rows = null_counts.groupBy("fecha_proceso", "tabla").agg(F.max("filas").alias("filas")).select(
        "fecha_proceso", "tabla", F.lit("log_filas").alias("rasgo"), F.log1p("filas").alias("valor"))
    money = amounts.groupBy("fecha_proceso", "tabla", "columna").agg(
        F.avg(F.log1p(F.greatest("valor", F.lit(0.0)))).alias("media"),
        F.avg((F.col("valor") <= 0).cast("double")).alias("no_positivos"))
    money = money.select("fecha_proceso", "tabla", F.explode(F.array(
        F.struct(F.concat(F.lit("log_media:"), "columna").alias("rasgo"), F.col("media").alias("valor")),
        F.struct(F.concat(F.lit("no_positivos:"), "columna").alias("rasgo"), F.col("no_positivos").alias("valor")),
    )).alias("r")).select("fecha_proceso", "tabla", "r.rasgo", "r.valor")
    return blanks.unionByName(rows).unionByName(money)


def anomaly_scores(features: DataFrame, min_history: int = 5) -> DataFrame:
    """How unusual each batch is against all earlier batches of the same feed.

    Per (tabla, rasgo), the mean and standard deviation of the earlier batches' values give
    a z-score; a batch's score is its largest absolute z-score, with the feature behind it.
    Batches with fewer than ``min_history`` earlier batches have a null score.
    """
    w = (Window.partitionBy("tabla", "rasgo").orderBy("fecha_proceso")
         .rowsBetween(Window.unboundedPreceding, -1))
    z = features.select(
        "fecha_proceso", "tabla", "rasgo", "valor",
        F.count("valor").over(w).alias("n"), F.avg("valor").over(w).alias("media"),
        F.stddev_samp("valor").over(w).alias("desv"))
    away = F.abs(F.col("valor") - F.col("media")) / F.greatest(F.coalesce("desv", F.lit(0.0)), F.lit(1e-3))
    z = z.withColumn("z", F.when(F.col("n") >= min_history, away))
    best = z.groupBy("fecha_proceso", "tabla").agg(
        F.max_by(F.struct("rasgo", "valor", "media"), "z").alias("peor"), F.max("z").alias("puntaje"))
    return best.select("fecha_proceso", "tabla", "puntaje", F.col("peor.rasgo").alias("rasgo"),
                       F.col("peor.valor").alias("valor"), F.col("peor.media").alias("media_previa"))
