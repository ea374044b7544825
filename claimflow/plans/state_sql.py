"""DuckDB reference SQL for the current-state, history and report jobs."""

from __future__ import annotations

from claimflow.plans.quality_sql import BATCH_VERDICTS_SQL, ORPHAN_CLAIMS_SQL
from claimflow.plans.sqltext import batch, blank, iso, number, text

TYPED = f"""
WITH accepted AS (
  SELECT fecha_proceso FROM ({BATCH_VERDICTS_SQL}) v WHERE estado_final = 'VALIDO'
), tp_all AS (
  SELECT {batch('archivo')} AS fecha_proceso, {text('poliza_id')} AS poliza_id, {text('cliente_id')} AS cliente_id,
    {text('producto')} AS producto, {number('suma_asegurada')} AS suma_asegurada,
    {number('prima_mensual')} AS prima_mensual, {iso('fecha_inicio')} AS fecha_inicio,
    {text('estado')} AS estado, {text('region')} AS region, {text('canal')} AS canal, archivo
  FROM polizas
), tc_all AS (
  SELECT {batch('archivo')} AS fecha_proceso, {text('siniestro_id')} AS siniestro_id,
    {text('poliza_id')} AS poliza_id, {iso('fecha_siniestro')} AS fecha_siniestro,
    {text('tipo_siniestro')} AS tipo_siniestro, {number('monto_reclamado')} AS monto_reclamado,
    {text('estado')} AS estado, archivo
  FROM siniestros
), tp AS (
  SELECT * FROM tp_all WHERE poliza_id IS NOT NULL AND fecha_proceso IN (SELECT fecha_proceso FROM accepted)
), tc AS (
  SELECT * FROM tc_all WHERE siniestro_id IS NOT NULL AND fecha_proceso IN (SELECT fecha_proceso FROM accepted)
), pstate AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY poliza_id) AS envios,
      min(fecha_proceso) OVER (PARTITION BY poliza_id) AS primera,
      row_number() OVER (PARTITION BY poliza_id ORDER BY fecha_proceso DESC, estado DESC NULLS LAST,
        prima_mensual DESC NULLS LAST, suma_asegurada DESC NULLS LAST, cliente_id DESC NULLS LAST,
        producto DESC NULLS LAST, fecha_inicio DESC NULLS LAST, region DESC NULLS LAST,
        canal DESC NULLS LAST) AS rn
    FROM tp) WHERE rn = 1
), cstate AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY siniestro_id) AS envios,
      min(fecha_proceso) OVER (PARTITION BY siniestro_id) AS primera,
      row_number() OVER (PARTITION BY siniestro_id ORDER BY fecha_proceso DESC, estado DESC NULLS LAST,
        monto_reclamado DESC NULLS LAST, poliza_id DESC NULLS LAST, fecha_siniestro DESC NULLS LAST,
        tipo_siniestro DESC NULLS LAST) AS rn
    FROM tc) WHERE rn = 1
), pdaily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY poliza_id, fecha_proceso ORDER BY estado DESC NULLS LAST,
        prima_mensual DESC NULLS LAST, suma_asegurada DESC NULLS LAST, cliente_id DESC NULLS LAST,
        producto DESC NULLS LAST, fecha_inicio DESC NULLS LAST, region DESC NULLS LAST,
        canal DESC NULLS LAST) AS rn
    FROM tp) WHERE rn = 1
), cdaily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY siniestro_id, fecha_proceso ORDER BY estado DESC NULLS LAST,
        monto_reclamado DESC NULLS LAST, poliza_id DESC NULLS LAST, fecha_siniestro DESC NULLS LAST,
        tipo_siniestro DESC NULLS LAST) AS rn
    FROM tc) WHERE rn = 1
)
"""

POLICY_CURRENT_STATE_SQL = TYPED + """
SELECT poliza_id, cliente_id, producto, suma_asegurada, prima_mensual, fecha_inicio, estado, region, canal,
  fecha_proceso, CAST(envios AS BIGINT) AS envios FROM pstate
"""

CLAIM_CURRENT_STATE_SQL = TYPED + """
SELECT siniestro_id, poliza_id, fecha_siniestro, tipo_siniestro, monto_reclamado, estado, fecha_proceso,
  CAST(envios AS BIGINT) AS envios FROM cstate
"""

POLICY_HISTORY_SQL = TYPED + """
, marked AS (
  SELECT *, CASE WHEN lag(fecha_proceso) OVER w IS NULL
      OR lag(cliente_id) OVER w IS DISTINCT FROM cliente_id OR lag(producto) OVER w IS DISTINCT FROM producto
      OR lag(suma_asegurada) OVER w IS DISTINCT FROM suma_asegurada
      OR lag(prima_mensual) OVER w IS DISTINCT FROM prima_mensual
      OR lag(fecha_inicio) OVER w IS DISTINCT FROM fecha_inicio OR lag(estado) OVER w IS DISTINCT FROM estado
      OR lag(region) OVER w IS DISTINCT FROM region THEN 1 ELSE 0 END AS nuevo
  FROM pdaily WINDOW w AS (PARTITION BY poliza_id ORDER BY fecha_proceso)
), numbered AS (
  SELECT *, sum(nuevo) OVER (PARTITION BY poliza_id ORDER BY fecha_proceso
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked
)
SELECT poliza_id, CAST(version AS INTEGER) AS version, fecha_proceso AS valido_desde,
  lead(fecha_proceso) OVER (PARTITION BY poliza_id ORDER BY version) AS valido_hasta,
  cliente_id, producto, suma_asegurada, prima_mensual, fecha_inicio, estado, region
FROM numbered WHERE nuevo = 1
"""

CLAIM_STATUS_TRANSITIONS_SQL = TYPED + """
, pairs AS (
  SELECT lag(estado) OVER w AS desde, estado AS hasta, lag(fecha_proceso) OVER w AS antes
  FROM cdaily WINDOW w AS (PARTITION BY siniestro_id ORDER BY fecha_proceso)
)
SELECT desde, hasta, CAST(count(*) AS BIGINT) AS transiciones FROM pairs
WHERE antes IS NOT NULL AND desde IS DISTINCT FROM hasta GROUP BY ALL
"""

CLIENT_PORTFOLIO_SQL = TYPED + """
SELECT cliente_id, CAST(count(*) AS BIGINT) AS polizas,
  CAST(count(*) FILTER (estado = 'ACTIVA') AS BIGINT) AS activas,
  sum(suma_asegurada) AS suma_total, sum(prima_mensual) AS prima_total
FROM pstate WHERE cliente_id IS NOT NULL GROUP BY cliente_id
"""

PRODUCT_MIX_BY_CHANNEL_SQL = TYPED + """
SELECT canal, producto, CAST(count(*) AS BIGINT) AS polizas, sum(suma_asegurada) AS suma_total
FROM pstate GROUP BY ALL
"""

CANCELLED_POLICY_CLAIMS_SQL = TYPED + """
SELECT p.producto, CAST(count(DISTINCT p.poliza_id) AS BIGINT) AS polizas,
  CAST(count(*) AS BIGINT) AS siniestros, sum(c.monto_reclamado) AS monto_total
FROM cstate c JOIN pstate p ON p.poliza_id = c.poliza_id
WHERE p.estado = 'CANCELADA' GROUP BY p.producto
"""

TOP_CLAIMED_POLICIES_SQL = TYPED + """
SELECT CAST(row_number() OVER (ORDER BY monto_total DESC NULLS LAST, poliza_id) AS INTEGER) AS rango,
  poliza_id, siniestros, monto_total
FROM (SELECT poliza_id, CAST(count(*) AS BIGINT) AS siniestros, sum(monto_reclamado) AS monto_total
      FROM cstate WHERE poliza_id IS NOT NULL GROUP BY poliza_id)
ORDER BY monto_total DESC NULLS LAST, poliza_id LIMIT 10
"""

PENDING_CLAIMS_AGING_SQL = TYPED + """
, aged AS (
  SELECT *, (SELECT max(fecha_proceso) FROM accepted) - primera AS dias FROM cstate WHERE estado = 'PENDIENTE'
)
SELECT CASE WHEN dias <= 7 THEN '0-7' WHEN dias <= 30 THEN '8-30' ELSE '31+' END AS tramo,
  CAST(count(*) AS BIGINT) AS siniestros, sum(monto_reclamado) AS monto_total
FROM aged GROUP BY 1
"""

INGEST_POLICY_BATCHES_SQL = TYPED + """
SELECT fecha_proceso, poliza_id, cliente_id, producto, suma_asegurada, prima_mensual, fecha_inicio, estado,
  region, canal, archivo FROM tp_all
"""

INGEST_CLAIM_BATCHES_SQL = TYPED + """
SELECT fecha_proceso, siniestro_id, poliza_id, fecha_siniestro, tipo_siniestro, monto_reclamado, estado, archivo
FROM tc_all
"""

CLAIM_STATUS_BREAKDOWN_SQL = TYPED + """
SELECT fecha_proceso, tipo_siniestro, estado, CAST(count(*) AS BIGINT) AS filas,
  sum(monto_reclamado) AS monto_total FROM tc_all GROUP BY ALL
"""

REPORTING_LAG_BY_TYPE_SQL = TYPED + """
SELECT tipo_siniestro, CAST(count(*) AS BIGINT) AS filas, avg(fecha_proceso - fecha_siniestro) AS dias_medio,
  CAST(min(fecha_proceso - fecha_siniestro) AS INTEGER) AS dias_min,
  CAST(max(fecha_proceso - fecha_siniestro) AS INTEGER) AS dias_max
FROM tc_all WHERE fecha_siniestro IS NOT NULL GROUP BY tipo_siniestro
"""

POLICY_CONFLICTS_SQL = f"""
SELECT poliza_id, CAST(count(DISTINCT {text('producto')}) AS BIGINT) AS productos,
  CAST(count(DISTINCT {text('cliente_id')}) AS BIGINT) AS clientes,
  CAST(count(DISTINCT {batch('archivo')}) AS BIGINT) AS fechas
FROM polizas WHERE NOT {blank('poliza_id')} GROUP BY poliza_id
HAVING count(DISTINCT {text('producto')}) > 1 OR count(DISTINCT {text('cliente_id')}) > 1
"""

CLAIMS_BEFORE_POLICY_START_SQL = f"""
WITH p AS (
  SELECT {batch('archivo')} AS fecha_proceso, poliza_id, {iso('fecha_inicio')} AS fecha_inicio
  FROM polizas WHERE NOT {blank('poliza_id')}
), c AS (
  SELECT {batch('archivo')} AS fecha_proceso, {text('siniestro_id')} AS siniestro_id, poliza_id,
    {iso('fecha_siniestro')} AS fecha_siniestro
  FROM siniestros WHERE NOT {blank('poliza_id')}
)
SELECT DISTINCT c.fecha_proceso, c.siniestro_id, c.poliza_id, c.fecha_siniestro, p.fecha_inicio,
  CAST(p.fecha_inicio - c.fecha_siniestro AS INTEGER) AS dias
FROM c JOIN p ON p.fecha_proceso = c.fecha_proceso AND p.poliza_id = c.poliza_id
WHERE c.fecha_siniestro < p.fecha_inicio
"""

ORPHAN_RESOLUTION_SQL = f"""
WITH o AS ({ORPHAN_CLAIMS_SQL}),
sent AS (SELECT DISTINCT poliza_id, {batch('archivo')} AS d FROM polizas),
found AS (
  SELECT o.fecha_proceso, o.siniestro_id, o.poliza_id,
    (SELECT max(d) FROM sent s WHERE s.poliza_id = o.poliza_id AND s.d < o.fecha_proceso) AS fecha_anterior,
    (SELECT min(d) FROM sent s WHERE s.poliza_id = o.poliza_id AND s.d > o.fecha_proceso) AS fecha_siguiente
  FROM o WHERE NOT {blank('o.poliza_id')}
)
SELECT *, CASE WHEN fecha_anterior IS NOT NULL THEN 'previa' WHEN fecha_siguiente IS NOT NULL THEN 'tardia'
              ELSE 'nunca' END AS situacion
FROM found
"""

REPEATED_LOSSES_SQL = TYPED + """
SELECT poliza_id, fecha_siniestro, upper(trim(tipo_siniestro, ' ')) AS tipo, count(*) AS siniestros,
  count(*) FILTER (estado = 'APROBADO') AS aprobados, sum(monto_reclamado) AS monto_total,
  list(siniestro_id ORDER BY siniestro_id) AS ids
FROM cstate WHERE poliza_id IS NOT NULL AND fecha_siniestro IS NOT NULL AND tipo_siniestro IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CLAIMS_DEVELOPMENT_SQL = TYPED + """
, aged AS (
  SELECT CAST(date_trunc('month', fecha_siniestro) AS DATE) AS mes_siniestro, monto_reclamado,
    CAST(date_diff('month', fecha_siniestro, primera) AS INT) AS desarrollo
  FROM cstate WHERE fecha_siniestro IS NOT NULL
)
SELECT c.mes_siniestro, c.desarrollo, count(*) FILTER (a.desarrollo = c.desarrollo) AS siniestros,
  sum(a.monto_reclamado) FILTER (a.desarrollo = c.desarrollo) AS monto_total,
  count(*) AS siniestros_acum, sum(a.monto_reclamado) AS monto_acum
FROM (SELECT DISTINCT mes_siniestro, desarrollo FROM aged) c
JOIN aged a ON a.mes_siniestro = c.mes_siniestro AND a.desarrollo <= c.desarrollo
GROUP BY c.mes_siniestro, c.desarrollo
"""

CLAIM_FREQUENCY_SQL = TYPED + """
, months AS (
  SELECT DISTINCT CAST(date_trunc('month', fecha_proceso) AS DATE) AS mes FROM accepted
), current_rows AS (
  SELECT m.mes, p.poliza_id, p.producto,
    row_number() OVER (PARTITION BY m.mes, p.poliza_id ORDER BY p.fecha_proceso DESC) AS rn
  FROM months m JOIN pdaily p ON date_trunc('month', p.fecha_proceso) <= m.mes
), current_policies AS (
  SELECT mes, poliza_id, producto FROM current_rows WHERE rn = 1 AND producto IS NOT NULL
)
SELECT p.mes, p.producto, count(DISTINCT p.poliza_id) AS polizas, count(c.siniestro_id) AS siniestros,
  1000.0 * count(c.siniestro_id) / count(DISTINCT p.poliza_id) AS frecuencia
FROM current_policies p
LEFT JOIN cstate c ON c.poliza_id = p.poliza_id AND date_trunc('month', c.primera) = p.mes
GROUP BY p.mes, p.producto
"""


def _merged(table: str, daily: str, key: str, values: str) -> str:
    return f"""
  SELECT a.fecha_proceso, '{table}' AS tabla, count({key}) FILTER (antes IS NULL) AS altas,
    count({key}) FILTER (antes IS NOT NULL AND antes IS DISTINCT FROM ahora) AS cambios,
    count({key}) FILTER (antes IS NOT NULL AND antes IS NOT DISTINCT FROM ahora) AS iguales
  FROM accepted a LEFT JOIN (
    SELECT fecha_proceso, {key}, row({values}) AS ahora,
      lag(row({values})) OVER (PARTITION BY {key} ORDER BY fecha_proceso) AS antes
    FROM {daily}) d ON d.fecha_proceso = a.fecha_proceso
  GROUP BY a.fecha_proceso"""


MERGED_BATCHES_SQL = TYPED + f"""
, merges AS ({_merged('polizas', 'pdaily', 'poliza_id',
    'estado, prima_mensual, suma_asegurada, cliente_id, producto, fecha_inicio, region, canal')}
  UNION ALL {_merged('siniestros', 'cdaily', 'siniestro_id',
    'estado, monto_reclamado, poliza_id, fecha_siniestro, tipo_siniestro')}
)
SELECT *, CAST(sum(altas) OVER (PARTITION BY tabla ORDER BY fecha_proceso) AS BIGINT) AS total FROM merges
"""

WAREHOUSE_RECONCILIATION_SQL = f"""
WITH dated AS (SELECT {batch('ruta')} AS fecha FROM archivos), every AS (
  SELECT fecha FROM dated UNION SELECT fecha_proceso FROM auditoria_historica UNION SELECT fecha_carga FROM resumen_historico
), counted AS (
  SELECT e.fecha, (SELECT count(*) FROM dated d WHERE d.fecha = e.fecha) AS archivos,
    (SELECT count(DISTINCT proceso_id) FROM auditoria_historica a WHERE a.fecha_proceso = e.fecha) AS ejecuciones,
    (SELECT count(*) FROM resumen_historico r WHERE r.fecha_carga = e.fecha) AS filas_resumen,
    (SELECT count(*) FROM auditoria_historica a WHERE a.fecha_proceso = e.fecha AND estado_final = 'VALIDO') AS validos,
    (SELECT count(*) FROM auditoria_historica a WHERE a.fecha_proceso = e.fecha AND estado_final = 'CORRUPTO') AS corruptos
  FROM every e
)
SELECT fecha, archivos, ejecuciones, filas_resumen, CASE
  WHEN validos > 0 AND filas_resumen > 0 THEN 'correcto' WHEN validos > 0 THEN 'falta_resumen'
  WHEN filas_resumen > 0 THEN 'resumen_sin_aceptar' WHEN corruptos > 0 THEN 'correcto'
  WHEN ejecuciones > 0 THEN 'sin_terminar' ELSE 'sin_ejecutar' END AS situacion
FROM counted
"""
