"""DuckDB reference SQL for the routing, warehouse and audit jobs."""

from __future__ import annotations

from claimflow.plans.quality_sql import BATCH_VERDICTS_SQL
from claimflow.plans.sqltext import PRELUDE, number
from claimflow.plans.summary_sql import CLEAN, JOINED_SUMMARY

AUDIT_ROWS_SQL = PRELUDE + f"""
, verdict AS (SELECT * FROM ({BATCH_VERDICTS_SQL}) v)
, bad_rows AS (
  SELECT 'polizas' AS tabla, rid, archivo FROM blank_cells WHERE tabla = 'polizas'
  UNION SELECT 'polizas', rid, archivo FROM pol
    WHERE {number('suma_asegurada')} <= 0 OR {number('prima_mensual')} <= 0
  UNION SELECT 'siniestros', rid, archivo FROM blank_cells WHERE tabla = 'siniestros'
  UNION SELECT 'siniestros', rid, archivo FROM cla_orphan
    WHERE huerfano OR {number('monto_reclamado')} <= 0
), per_file AS (
  SELECT f.ruta, f.fecha_proceso,
    CASE f.tabla WHEN 'polizas' THEN (SELECT count(*) FROM pol p WHERE p.archivo = f.ruta)
         ELSE (SELECT count(*) FROM cla c WHERE c.archivo = f.ruta) END AS filas,
    (SELECT count(*) FROM bad_rows b WHERE b.archivo = f.ruta AND b.tabla = f.tabla) AS invalidas
  FROM files f
)
SELECT 'audit-run' AS proceso_id, p.fecha_proceso, p.ruta AS nombre_archivo,
  CAST(CASE WHEN v.motivo IS NULL OR v.motivo = 'rate' THEN p.filas - p.invalidas END AS BIGINT) AS registros_validos,
  CAST(CASE WHEN v.motivo IS NULL OR v.motivo = 'rate' THEN p.invalidas END AS BIGINT) AS registros_invalidos,
  v.tasa_error, CAST(0 AS BIGINT) AS tiempo_ejecucion_seg, v.estado_final, v.motivo AS mensaje_error
FROM per_file p LEFT JOIN verdict v USING (fecha_proceso)
"""

ROUTE_BATCHES_SQL = PRELUDE + f"""
, verdict AS (SELECT * FROM ({BATCH_VERDICTS_SQL}) v)
, counts AS (
  SELECT fecha_proceso, 'polizas' AS tabla, count(*) AS filas FROM pol GROUP BY 1
  UNION ALL SELECT fecha_proceso, 'siniestros', count(*) FROM cla GROUP BY 1
)
SELECT c.fecha_proceso, c.tabla,
  CASE WHEN v.estado_final = 'VALIDO' THEN 'proceso' ELSE 'cuarentena' END AS destino,
  CAST(c.filas AS BIGINT) AS filas
FROM counts c LEFT JOIN verdict v USING (fecha_proceso)
"""

SUMMARY_PARTITION_LOAD_SQL = CLEAN + f"""
SELECT producto, numero_polizas, total_suma_asegurada, total_prima_mensual, numero_siniestros,
       total_monto_reclamado, fecha_carga
FROM resumen_historico WHERE fecha_carga NOT IN (SELECT fecha_proceso FROM accepted)
UNION ALL
SELECT * FROM ({JOINED_SUMMARY}) s WHERE fecha_carga IN (SELECT fecha_proceso FROM accepted)
"""

QUARANTINE_BATCHES_SQL = PRELUDE + f"""
, verdict AS (SELECT * FROM ({BATCH_VERDICTS_SQL}) v)
SELECT f.fecha_proceso, f.ruta AS archivo, f.tabla, v.motivo,
  CAST(CASE f.tabla WHEN 'polizas' THEN (SELECT count(*) FROM pol p WHERE p.archivo = f.ruta)
       ELSE (SELECT count(*) FROM cla c WHERE c.archivo = f.ruta) END AS BIGINT) AS filas
FROM files f JOIN verdict v USING (fecha_proceso)
WHERE v.estado_final = 'CORRUPTO'
"""

SEQUENTIAL_BACKFILL_SQL = f"""
WITH v AS (SELECT * FROM ({BATCH_VERDICTS_SQL}) x),
first_bad AS (SELECT min(fecha_proceso) AS d FROM v WHERE estado_final = 'CORRUPTO')
SELECT v.fecha_proceso,
  CASE WHEN f.d IS NULL OR v.fecha_proceso < f.d THEN 'cargado'
       WHEN v.fecha_proceso = f.d THEN 'cuarentena' ELSE 'bloqueado' END AS resultado
FROM v, first_bad f
"""

RESUME_AFTER_STOP_SQL = f"""
SELECT fecha_proceso, estado_final, motivo FROM ({BATCH_VERDICTS_SQL}) v
WHERE fecha_proceso NOT IN (
  SELECT fecha_proceso FROM auditoria_historica WHERE estado_final IS NOT NULL)
"""

SUMMARY_RELOAD_DIFF_SQL = CLEAN + f"""
, reload_dates AS (
  SELECT fecha_proceso FROM accepted WHERE fecha_proceso IN (SELECT fecha_carga FROM resumen_historico)
)
, old AS (SELECT * FROM resumen_historico WHERE fecha_carga IN (SELECT fecha_proceso FROM reload_dates))
, new AS (SELECT * FROM ({JOINED_SUMMARY}) s WHERE fecha_carga IN (SELECT fecha_proceso FROM reload_dates))
, both_sides AS (
  SELECT coalesce(o.fecha_carga, n.fecha_carga) AS fecha_carga, coalesce(o.producto, n.producto) AS producto,
    o.fecha_carga IS NOT NULL AS has_old, n.fecha_carga IS NOT NULL AS has_new,
    o.numero_polizas AS po, n.numero_polizas AS pn, o.total_suma_asegurada AS so, n.total_suma_asegurada AS sn,
    o.total_prima_mensual AS ro, n.total_prima_mensual AS rn, o.numero_siniestros AS co, n.numero_siniestros AS cn,
    o.total_monto_reclamado AS mo, n.total_monto_reclamado AS mn
  FROM old o FULL JOIN new n ON o.fecha_carga = n.fecha_carga AND o.producto = n.producto
)
SELECT fecha_carga, producto,
  CASE WHEN NOT has_old THEN 'nuevo' WHEN NOT has_new THEN 'borrado'
       WHEN po IS NOT DISTINCT FROM pn AND co IS NOT DISTINCT FROM cn
        AND ((so IS NULL AND sn IS NULL) OR coalesce(abs(so - sn) <= 1e-9 * greatest(abs(so), abs(sn)), false))
        AND ((ro IS NULL AND rn IS NULL) OR coalesce(abs(ro - rn) <= 1e-9 * greatest(abs(ro), abs(rn)), false))
        AND ((mo IS NULL AND mn IS NULL) OR coalesce(abs(mo - mn) <= 1e-9 * greatest(abs(mo), abs(mn)), false))
       THEN 'igual' ELSE 'cambiado' END AS cambio,
  po AS numero_polizas_antes, pn AS numero_polizas_despues,
  mo AS total_monto_reclamado_antes, mn AS total_monto_reclamado_despues
FROM both_sides
"""

CREATE_WAREHOUSE_TABLES_SQL = """
SELECT tabla, columna, tipo, CAST(posicion AS INTEGER) AS posicion, particion FROM (VALUES
  ('resumen_producto_diario', 'producto', 'STRING', 1, false),
  ('resumen_producto_diario', 'numero_polizas', 'BIGINT', 2, false),
  ('resumen_producto_diario', 'total_suma_asegurada', 'DOUBLE', 3, false),
  ('resumen_producto_diario', 'total_prima_mensual', 'DOUBLE', 4, false),
  ('resumen_producto_diario', 'numero_siniestros', 'BIGINT', 5, false),
  ('resumen_producto_diario', 'total_monto_reclamado', 'DOUBLE', 6, false),
  ('resumen_producto_diario', 'fecha_carga', 'DATE', 7, true),
  ('auditoria_proceso', 'proceso_id', 'STRING', 1, false),
  ('auditoria_proceso', 'fecha_proceso', 'DATE', 2, true),
  ('auditoria_proceso', 'nombre_archivo', 'STRING', 3, false),
  ('auditoria_proceso', 'registros_validos', 'BIGINT', 4, false),
  ('auditoria_proceso', 'registros_invalidos', 'BIGINT', 5, false),
  ('auditoria_proceso', 'tasa_error', 'DOUBLE', 6, false),
  ('auditoria_proceso', 'tiempo_ejecucion_seg', 'BIGINT', 7, false),
  ('auditoria_proceso', 'estado_final', 'STRING', 8, false),
  ('auditoria_proceso', 'mensaje_error', 'STRING', 9, false)
) AS t(tabla, columna, tipo, posicion, particion)
"""

AUDIT_RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT fecha_proceso, proceso_id, bool_or(estado_final IS NOT NULL) AS fin
  FROM auditoria_historica GROUP BY ALL
)
SELECT r.fecha_proceso, CAST(count(*) AS BIGINT) AS ejecuciones,
  CAST(count(*) FILTER (fin) AS BIGINT) AS terminadas,
  CAST(count(*) FILTER (NOT fin) AS BIGINT) AS interrumpidas,
  CAST((SELECT count(DISTINCT nombre_archivo) FROM auditoria_historica a WHERE a.fecha_proceso = r.fecha_proceso)
       AS BIGINT) AS archivos,
  coalesce((SELECT list_sort(list(DISTINCT estado_final) FILTER (estado_final IS NOT NULL)) FROM auditoria_historica a
   WHERE a.fecha_proceso = r.fecha_proceso), CAST([] AS VARCHAR[])) AS estados,
  count(*) FILTER (fin) = 0 AS pendiente
FROM runs r GROUP BY r.fecha_proceso
"""

QUARANTINED_POLICIES_SQL = PRELUDE + f"""
SELECT p.poliza_id, p.cliente_id, p.producto, p.suma_asegurada, p.prima_mensual, p.fecha_inicio, p.estado,
  p.region, p.canal, p.archivo, v.motivo, p.fecha_proceso
FROM pol p JOIN ({BATCH_VERDICTS_SQL}) v USING (fecha_proceso) WHERE v.estado_final = 'CORRUPTO'
"""

QUARANTINED_CLAIMS_SQL = PRELUDE + f"""
SELECT c.siniestro_id, c.poliza_id, c.fecha_siniestro, c.tipo_siniestro, c.monto_reclamado, c.estado,
  c.archivo, v.motivo, c.fecha_proceso
FROM cla c JOIN ({BATCH_VERDICTS_SQL}) v USING (fecha_proceso) WHERE v.estado_final = 'CORRUPTO'
"""
