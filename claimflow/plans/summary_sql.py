"""DuckDB reference SQL for the summary jobs: the row-level join, then the aggregate."""

from __future__ import annotations

from claimflow.plans.quality_sql import BATCH_VERDICTS_SQL
from claimflow.plans.sqltext import batch, blank, number, text

CLEAN = f"""
WITH cp AS (
  SELECT {batch('archivo')} AS fecha_proceso, poliza_id, producto,
         {number('suma_asegurada')} AS suma_asegurada, {number('prima_mensual')} AS prima_mensual,
         {text('region')} AS region
  FROM polizas WHERE NOT {blank('poliza_id')} AND NOT {blank('producto')}
), cc AS (
  SELECT {batch('archivo')} AS fecha_proceso, siniestro_id, poliza_id,
         {number('monto_reclamado')} AS monto_reclamado, {text('estado')} AS estado
  FROM siniestros WHERE NOT {blank('siniestro_id')} AND NOT {blank('poliza_id')}
), accepted AS (
  SELECT fecha_proceso FROM ({BATCH_VERDICTS_SQL}) v WHERE estado_final = 'VALIDO'
), joined AS (
  SELECT p.*, c.siniestro_id, c.monto_reclamado
  FROM cp p LEFT JOIN cc c ON c.fecha_proceso = p.fecha_proceso AND c.poliza_id = p.poliza_id
), per_policy AS (
  SELECT fecha_proceso, poliza_id, count(*) AS k, sum(monto_reclamado) AS s FROM cc GROUP BY ALL
), policy_rows AS (
  SELECT p.*, coalesce(t.k, 0) AS k, t.s
  FROM cp p LEFT JOIN per_policy t ON t.fecha_proceso = p.fecha_proceso AND t.poliza_id = p.poliza_id
)
"""

CLEAN_POLICIES_SQL = CLEAN + """
SELECT fecha_proceso, poliza_id, producto, suma_asegurada, prima_mensual FROM cp
"""

CLEAN_CLAIMS_SQL = CLEAN + """
SELECT fecha_proceso, siniestro_id, poliza_id, monto_reclamado, estado FROM cc
"""

POLICY_CLAIMS_JOIN_SQL = CLEAN + """
SELECT fecha_proceso, poliza_id, producto, suma_asegurada, prima_mensual, siniestro_id, monto_reclamado
FROM joined
"""

JOINED_SUMMARY = """
SELECT producto, CAST(count(poliza_id) AS BIGINT) AS numero_polizas,
  sum(suma_asegurada) AS total_suma_asegurada, sum(prima_mensual) AS total_prima_mensual,
  CAST(count(siniestro_id) AS BIGINT) AS numero_siniestros,
  sum(monto_reclamado) AS total_monto_reclamado, fecha_proceso AS fecha_carga
FROM joined GROUP BY producto, fecha_proceso
"""

POLICY_SUMMARY = """
SELECT producto, CAST(count(*) AS BIGINT) AS numero_polizas,
  sum(suma_asegurada) AS total_suma_asegurada, sum(prima_mensual) AS total_prima_mensual,
  CAST(sum(k) AS BIGINT) AS numero_siniestros, sum(s) AS total_monto_reclamado,
  fecha_proceso AS fecha_carga
FROM policy_rows GROUP BY producto, fecha_proceso
"""

PRODUCT_SUMMARY_SQL = CLEAN + JOINED_SUMMARY

POLICY_GRAIN_SUMMARY_SQL = CLEAN + POLICY_SUMMARY

PRODUCT_LOOKUP_SQL = CLEAN + f"SELECT * FROM ({JOINED_SUMMARY}) s WHERE producto = 'AUTO'"

SUMMARY_BY_PRODUCT_REGION_SQL = CLEAN + """
SELECT fecha_proceso AS fecha_carga, producto, region, CAST(count(poliza_id) AS BIGINT) AS numero_polizas,
  sum(suma_asegurada) AS total_suma_asegurada, sum(prima_mensual) AS total_prima_mensual,
  CAST(count(siniestro_id) AS BIGINT) AS numero_siniestros, sum(monto_reclamado) AS total_monto_reclamado
FROM joined WHERE fecha_proceso IN (SELECT fecha_proceso FROM accepted)
GROUP BY fecha_proceso, producto, region
"""

MONTHLY_PRODUCT_SUMMARY_SQL = CLEAN + f"""
SELECT CAST(date_trunc('month', fecha_carga) AS DATE) AS mes, producto, CAST(count(*) AS BIGINT) AS dias,
  CAST(sum(numero_polizas) AS BIGINT) AS numero_polizas, sum(total_suma_asegurada) AS total_suma_asegurada,
  sum(total_prima_mensual) AS total_prima_mensual, CAST(sum(numero_siniestros) AS BIGINT) AS numero_siniestros,
  sum(total_monto_reclamado) AS total_monto_reclamado
FROM ({JOINED_SUMMARY}) s WHERE fecha_carga IN (SELECT fecha_proceso FROM accepted)
GROUP BY ALL
"""

CLAIMS_FAN_OUT_SQL = CLEAN + f"""
SELECT j.fecha_carga AS fecha_proceso, j.producto, j.numero_polizas AS filas_unidas,
  p.numero_polizas AS filas_poliza, j.numero_polizas / p.numero_polizas AS factor
FROM ({JOINED_SUMMARY}) j JOIN ({POLICY_SUMMARY}) p USING (fecha_carga, producto)
"""

LOSS_RATIO_SQL = CLEAN + f"""
SELECT producto, sum(total_prima_mensual) AS prima_total, sum(total_monto_reclamado) AS monto_total,
  CASE WHEN sum(total_prima_mensual) <> 0 THEN sum(total_monto_reclamado) / sum(total_prima_mensual) END
    AS siniestralidad
FROM ({POLICY_SUMMARY}) s WHERE fecha_carga IN (SELECT fecha_proceso FROM accepted)
GROUP BY producto
"""

PRODUCT_TOTALS_POOLED_SQL = CLEAN + """
SELECT 'joined' AS grano, producto, CAST(count(poliza_id) AS BIGINT) AS numero_polizas,
  CAST(sum(round(suma_asegurada::DECIMAL(38,6), 2)) AS DECIMAL(18,2)) AS total_suma_asegurada,
  CAST(sum(round(prima_mensual::DECIMAL(38,6), 2)) AS DECIMAL(18,2)) AS total_prima_mensual,
  CAST(count(siniestro_id) AS BIGINT) AS numero_siniestros,
  CAST(sum(round(monto_reclamado::DECIMAL(38,6), 2)) AS DECIMAL(18,2)) AS total_monto_reclamado
FROM joined GROUP BY producto
UNION ALL
SELECT 'policy', producto, CAST(count(*) AS BIGINT),
  CAST(sum(round(suma_asegurada::DECIMAL(38,6), 2)) AS DECIMAL(18,2)),
  CAST(sum(round(prima_mensual::DECIMAL(38,6), 2)) AS DECIMAL(18,2)),
  CAST(coalesce(sum(k), 0) AS BIGINT),
  CAST(sum(c.s) AS DECIMAL(18,2))
FROM cp p LEFT JOIN (SELECT fecha_proceso, poliza_id, count(*) AS k,
                            sum(round(monto_reclamado::DECIMAL(38,6), 2)) AS s FROM cc GROUP BY ALL) c
  USING (fecha_proceso, poliza_id)
GROUP BY producto
"""

LOSS_RATIO_BY_REGION_SQL = CLEAN + """
SELECT region, CAST(count(*) AS BIGINT) AS polizas, sum(prima_mensual) AS prima_total, sum(s) AS monto_total,
  CASE WHEN sum(prima_mensual) <> 0 THEN sum(s) / sum(prima_mensual) END AS siniestralidad
FROM policy_rows WHERE fecha_proceso IN (SELECT fecha_proceso FROM accepted)
GROUP BY region
"""
