"""Summary jobs: clean rows, the policy-claim pairing and product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import batch_date
from claimflow.operators import quality as Q
from claimflow.operators import summary as S
from claimflow.session import fresh_dir, materialize
from claimflow.sources import csvfiles
from claimflow.sources.tables import ensure_columns, landing


def accepted_dates(land) -> DataFrame:
    """Batch dates judged VALIDO, one row each, computed once and stored (one row per date)."""
    stats = Q.file_measures(land.policies, land.claims, land.files)
    return materialize(Q.verdicts(land.files, stats).where(F.col("estado_final") == C.VALID)
                       .select("fecha_proceso"))


def _accepted(df: DataFrame, dates: DataFrame, col: str = "fecha_proceso") -> DataFrame:
    # One row per accepted batch date: bounded by the calendar, not by data volume.
    return df.join(F.broadcast(dates.withColumnRenamed("fecha_proceso", col)), col, "left_semi")


def clean_policies(spark: SparkSession, root: str) -> DataFrame:
    """Policy rows usable for the summary: key and product present, amounts numeric."""
    return S.clean_policies(landing(spark, root).policies)


def clean_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows usable for the summary: claim and policy keys present, amount numeric."""
    return S.clean_claims(landing(spark, root).claims)


def policy_claims_join(spark: SparkSession, root: str) -> DataFrame:
    """Each clean policy row with every clean claim row of its batch and policy."""
    land = landing(spark, root)
    return S.policy_claims_join(S.clean_policies(land.policies), S.clean_claims(land.claims))


def product_summary(spark: SparkSession, root: str, grain: str = S.JOINED) -> DataFrame:
    """Per batch date and product summary of all batches, with no quality gate."""
    land = landing(spark, root)
    return S.summary_columns(S.product_summary(
        S.clean_policies(land.policies), S.clean_claims(land.claims), grain=grain))


def product_summary_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Summarise every batch by product, write it as Parquet (replacing ``output``), read back."""
    output = output or fresh_dir(spark, "resumen")
    write_summary(product_summary(spark, root), output)
    return read_summary(spark, output)


def write_summary(summary: DataFrame, output: str) -> None:
    """One Parquet output folder, replaced whole, partitioned by load date, one file each.

    The summary has a handful of rows per load date, so gathering a date in one task
    is bounded by the number of products.
    """
    (summary.repartition("fecha_carga").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("fecha_carga").parquet(output))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A written summary folder in the warehouse schema and column order."""
    return spark.read.schema(C.SUMMARY_SCHEMA).parquet(path).select(*C.SUMMARY_SCHEMA.fieldNames())


def run_summary_files(spark: SparkSession, policy_path: str, claim_path: str,
                      output_path: str) -> DataFrame:
    """Summary of one pair of CSV files, the transformation command's entry point.

    Every field is read as text and bound by its header name. The load date is the batch
    date named by the file paths, else today. The result replaces ``output_path``.
    """
    pol = ensure_columns(csvfiles.read_csv_text(spark, policy_path), C.POLICY_TABLE)
    cla = ensure_columns(csvfiles.read_csv_text(spark, claim_path), C.CLAIM_TABLE)
    summary = S.summary_columns(S.product_summary(
        S.clean_policies(_dated(pol)), S.clean_claims(_dated(cla))))
    write_summary(summary, output_path)
    return read_summary(spark, output_path)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("fecha_proceso", F.coalesce(batch_date("archivo"), F.current_date()))


def product_summary_policy_grain(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date and product, claims totalled per policy first."""
    return product_summary(spark, root, grain=S.POLICY)


def product_lookup(spark: SparkSession, root: str, product: str = "AUTO") -> DataFrame:
    """One product's summary rows, matched exactly."""
    return product_summary(spark, root).where(F.col("producto") == F.lit(product))


def summary_by_product_region(spark: SparkSession, root: str) -> DataFrame:
    """Accepted batches summarised by date, product and region (joined grain)."""
    land = landing(spark, root)
    dates = accepted_dates(land)
    pol = S.clean_policies(_accepted(land.policies, dates), extra=("region",))
    cla = S.clean_claims(_accepted(land.claims, dates))
    out = S.product_summary(pol, cla, by=("producto", "region"))
    return out.select("fecha_carga", "producto", "region", *S.MEASURES)


def accepted_summary(spark: SparkSession, root: str, grain: str = S.JOINED) -> DataFrame:
    """Product summary of VALIDO batch dates only."""
    land = landing(spark, root)
    dates = accepted_dates(land)
    return S.summary_columns(S.product_summary(
        S.clean_policies(_accepted(land.policies, dates)),
        S.clean_claims(_accepted(land.claims, dates)), grain=grain))


def monthly_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted daily summaries rolled up to calendar months per product."""
    return S.monthly_rollup(accepted_summary(spark, root))


def claims_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Inflation of policy counts by the joined grain, per batch date and product."""
    land = landing(spark, root)
    pol, cla = S.clean_policies(land.policies), S.clean_claims(land.claims)
    return S.fan_out(S.product_summary(pol, cla, grain=S.JOINED),
                     S.product_summary(pol, cla, grain=S.POLICY))


def loss_ratio_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Claimed amount over premium per product, accepted batches, policy grain."""
    return S.loss_ratio(accepted_summary(spark, root, grain=S.POLICY))


def product_totals_pooled(spark: SparkSession, root: str) -> DataFrame:
    """All batches by product at both grains, money summed exactly to the cent."""
    land = landing(spark, root)
    pol, cla = S.clean_policies(land.policies, money="decimal"), S.clean_claims(land.claims, money="decimal")
    parts = []
    for grain in (S.JOINED, S.POLICY):
        daily = S.product_summary(pol, cla, grain=grain, money="decimal")
        parts.append(daily.groupBy("producto").agg(
            F.sum("numero_polizas").cast("long").alias("numero_polizas"),
            F.sum("total_suma_asegurada").cast("decimal(18,2)").alias("total_suma_asegurada"),
            F.sum("total_prima_mensual").cast("decimal(18,2)").alias("total_prima_mensual"),
            F.sum("numero_siniestros").cast("long").alias("numero_siniestros"),
            F.sum("total_monto_reclamado").cast("decimal(18,2)").alias("total_monto_reclamado"),
        ).select(F.lit(grain).alias("grano"), "*"))
    return parts[0].unionByName(parts[1])


def summary_parquet_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the product summary as Parquet, replacing the folder, and read it back."""
    return product_summary_job(spark, root, output)


def loss_ratio_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Claimed amount over premium per region (blank region as null), accepted batches,
    policy grain, so underwriting can compare territories."""
    land = landing(spark, root)
    dates = accepted_dates(land)
    pol = S.clean_policies(_accepted(land.policies, dates), extra=("region",))
    cla = S.clean_claims(_accepted(land.claims, dates))
    daily = S.product_summary(pol, cla, by=("region",), grain=S.POLICY)
    agg = daily.groupBy("region").agg(
        F.sum("numero_polizas").cast("long").alias("polizas"),
        F.sum("total_prima_mensual").alias("prima_total"),
        F.sum("total_monto_reclamado").alias("monto_total"))
    return agg.withColumn("siniestralidad", F.when(
        F.col("prima_total") != 0, F.col("monto_total") / F.col("prima_total")))
