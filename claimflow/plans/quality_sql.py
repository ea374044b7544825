"""DuckDB reference SQL for the quality jobs (see ``claimflow.plans.sqltext``)."""

from __future__ import annotations

from claimflow import contracts as C
from claimflow.plans.sqltext import PRELUDE, blank, lst, number, unreadable

QUALITY_SCORE_SQL = PRELUDE + """
SELECT fecha_proceso, CAST(filas_polizas AS BIGINT) AS filas_polizas,
       CAST(filas_siniestros AS BIGINT) AS filas_siniestros, CAST(nulos AS BIGINT) AS nulos,
       CAST(no_positivos AS BIGINT) AS no_positivos, CAST(huerfanos AS BIGINT) AS huerfanos,
       CAST(nulos + no_positivos + huerfanos AS BIGINT) AS errores,
       CASE WHEN filas_polizas + filas_siniestros = 0 THEN 0.0
            ELSE (nulos + no_positivos + huerfanos) / (filas_polizas + filas_siniestros) END AS tasa_error
FROM date_counts WHERE filas_polizas + filas_siniestros > 0
"""

BATCH_VERDICTS_SQL = PRELUDE + f"""
, per_date AS (
  SELECT d.fecha_proceso,
    NOT (EXISTS (SELECT 1 FROM files f WHERE f.fecha_proceso = d.fecha_proceso
                 AND f.tabla = 'polizas' AND len(f.encabezado) > 0)
         AND EXISTS (SELECT 1 FROM files f WHERE f.fecha_proceso = d.fecha_proceso
                     AND f.tabla = 'siniestros' AND len(f.encabezado) > 0)) AS falta_archivo,
    EXISTS (SELECT 1 FROM files f WHERE f.fecha_proceso = d.fecha_proceso AND (
        (f.tabla = 'polizas' AND len(list_filter({lst(C.POLICY_REQUIRED)}, lambda x: NOT list_contains(f.encabezado, x))) > 0)
     OR (f.tabla = 'siniestros' AND len(list_filter({lst(C.CLAIM_REQUIRED)}, lambda x: NOT list_contains(f.encabezado, x))) > 0))) AS falta_columna,
    EXISTS (SELECT 1 FROM files f WHERE f.fecha_proceso = d.fecha_proceso
            AND (f.lineas_malformadas > 0 OR f.codificacion <> 'UTF-8')) AS ilegible,
    (EXISTS (SELECT 1 FROM pol p WHERE p.fecha_proceso = d.fecha_proceso
             AND ({unreadable('p.suma_asegurada')} OR {unreadable('p.prima_mensual')}))
     OR EXISTS (SELECT 1 FROM cla c WHERE c.fecha_proceso = d.fecha_proceso
                AND {unreadable('c.monto_reclamado')})) AS tipo,
    CAST(d.filas_polizas + d.filas_siniestros AS BIGINT) AS filas,
    CAST(d.nulos + d.no_positivos + d.huerfanos AS BIGINT) AS errores
  FROM date_counts d WHERE d.fecha_proceso IN (SELECT fecha_proceso FROM files)
), judged AS (
  SELECT *, CASE WHEN filas = 0 THEN 0.0 ELSE errores / filas END AS tasa,
    CASE WHEN falta_archivo THEN 'missing_file' WHEN falta_columna THEN 'schema'
         WHEN ilegible THEN 'parse' WHEN tipo THEN 'type'
         WHEN (CASE WHEN filas = 0 THEN 0.0 ELSE errores / filas END) > {C.CORRUPTION_THRESHOLD} THEN 'rate'
    END AS motivo
  FROM per_date
)
SELECT fecha_proceso,
  CASE WHEN motivo IS NULL OR motivo = 'rate' THEN filas END AS filas,
  CASE WHEN motivo IS NULL OR motivo = 'rate' THEN errores END AS errores,
  CASE WHEN motivo IS NULL OR motivo = 'rate' THEN tasa END AS tasa_error,
  CASE WHEN motivo IS NULL OR motivo = 'rate' THEN printf('%.2f', tasa * 100) || '%' END AS tasa_texto,
  CASE WHEN motivo IS NULL THEN 'VALIDO' ELSE 'CORRUPTO' END AS estado_final,
  motivo
FROM judged
"""

VIOLATION_COUNTS_SQL = PRELUDE + f"""
, dates AS (SELECT fecha_proceso FROM pol UNION SELECT fecha_proceso FROM cla)
, rules AS (
  SELECT d.fecha_proceso, 'polizas' AS tabla, 'nulos' AS regla,
    coalesce((SELECT sum(nulos) FROM header_blanks h WHERE h.fecha_proceso = d.fecha_proceso AND h.tabla = 'polizas'), 0) AS casos FROM dates d
  UNION ALL SELECT d.fecha_proceso, 'polizas', 'suma_no_positiva',
    (SELECT count(*) FROM pol p WHERE p.fecha_proceso = d.fecha_proceso AND {number('p.suma_asegurada')} <= 0) FROM dates d
  UNION ALL SELECT d.fecha_proceso, 'polizas', 'prima_no_positiva',
    (SELECT count(*) FROM pol p WHERE p.fecha_proceso = d.fecha_proceso AND {number('p.prima_mensual')} <= 0) FROM dates d
  UNION ALL SELECT d.fecha_proceso, 'siniestros', 'nulos',
    coalesce((SELECT sum(nulos) FROM header_blanks h WHERE h.fecha_proceso = d.fecha_proceso AND h.tabla = 'siniestros'), 0) FROM dates d
  UNION ALL SELECT d.fecha_proceso, 'siniestros', 'monto_no_positivo',
    (SELECT count(*) FROM cla c WHERE c.fecha_proceso = d.fecha_proceso AND {number('c.monto_reclamado')} <= 0) FROM dates d
  UNION ALL SELECT d.fecha_proceso, 'siniestros', 'huerfanos',
    (SELECT count(*) FROM cla_orphan o WHERE o.fecha_proceso = d.fecha_proceso AND o.huerfano) FROM dates d
)
SELECT fecha_proceso, tabla, regla, CAST(casos AS BIGINT) AS casos FROM rules
"""

NULL_PROFILE_SQL = PRELUDE + f"""
, heads AS (
  SELECT ruta, tabla, fecha_proceso, unnest(encabezado) AS columna FROM files WHERE len(encabezado) > 0
)
SELECT h.fecha_proceso, h.tabla, h.columna,
  CAST(CASE h.tabla WHEN 'polizas' THEN (SELECT count(*) FROM pol p WHERE p.archivo = h.ruta)
       ELSE (SELECT count(*) FROM cla c WHERE c.archivo = h.ruta) END AS BIGINT) AS filas,
  CAST(coalesce((SELECT sum(nulos) FROM header_blanks b WHERE b.archivo = h.ruta AND b.columna = h.columna), 0) AS BIGINT) AS nulos
FROM heads h
"""

ORPHAN_CLAIMS_SQL = PRELUDE + """
SELECT fecha_proceso, siniestro_id, poliza_id, CAST(count(*) AS BIGINT) AS filas
FROM cla_orphan WHERE huerfano GROUP BY ALL
"""

NON_POSITIVE_AMOUNTS_SQL = PRELUDE + f"""
SELECT fecha_proceso, 'suma_asegurada' AS columna,
  CAST(count(*) FILTER ({number('suma_asegurada')} <= 0) AS BIGINT) AS casos FROM pol GROUP BY 1
UNION ALL SELECT fecha_proceso, 'prima_mensual',
  CAST(count(*) FILTER ({number('prima_mensual')} <= 0) AS BIGINT) FROM pol GROUP BY 1
UNION ALL SELECT fecha_proceso, 'monto_reclamado',
  CAST(count(*) FILTER ({number('monto_reclamado')} <= 0) AS BIGINT) FROM cla GROUP BY 1
"""

FAULT_PRESENCE_SQL = PRELUDE + f"""
, dates AS (SELECT fecha_proceso FROM pol UNION SELECT fecha_proceso FROM cla)
SELECT d.fecha_proceso,
  EXISTS (SELECT 1 FROM pol p WHERE p.fecha_proceso = d.fecha_proceso AND {number('p.suma_asegurada')} < 0) AS suma_negativa,
  EXISTS (SELECT 1 FROM pol p WHERE p.fecha_proceso = d.fecha_proceso AND {number('p.prima_mensual')} < 0) AS prima_negativa,
  EXISTS (SELECT 1 FROM cla c WHERE c.fecha_proceso = d.fecha_proceso AND {number('c.monto_reclamado')} = 0) AS monto_cero,
  EXISTS (SELECT 1 FROM header_blanks h WHERE h.fecha_proceso = d.fecha_proceso AND h.tabla = 'polizas') AS nulo_polizas,
  EXISTS (SELECT 1 FROM header_blanks h WHERE h.fecha_proceso = d.fecha_proceso AND h.tabla = 'siniestros') AS nulo_siniestros
FROM dates d
"""

UNREADABLE_VALUES_SQL = f"""
WITH bad AS (
  SELECT archivo, 'suma_asegurada' AS columna, suma_asegurada AS texto FROM polizas WHERE {unreadable('suma_asegurada')}
  UNION ALL SELECT archivo, 'prima_mensual', prima_mensual FROM polizas WHERE {unreadable('prima_mensual')}
  UNION ALL SELECT archivo, 'monto_reclamado', monto_reclamado FROM siniestros WHERE {unreadable('monto_reclamado')}
)
SELECT archivo, columna, CAST(count(*) AS BIGINT) AS valores,
  CAST(count(DISTINCT texto) AS BIGINT) AS distintos, min(texto COLLATE "binary") AS ejemplo
FROM bad GROUP BY ALL
"""

CAST_AMOUNTS_SQL = f"""
WITH cells AS (
  SELECT 'suma_asegurada' AS columna, suma_asegurada AS texto FROM polizas
  UNION ALL SELECT 'prima_mensual', prima_mensual FROM polizas
  UNION ALL SELECT 'monto_reclamado', monto_reclamado FROM siniestros
)
SELECT columna, texto,
  CASE WHEN {blank('texto')} THEN 'blank' WHEN {number('texto')} IS NOT NULL THEN 'numero'
       ELSE 'ilegible' END AS clase,
  {number('texto')} AS valor, CAST(count(*) AS BIGINT) AS filas
FROM cells WHERE texto IS NOT NULL GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = PRELUDE + f"""
, per_file AS (
  SELECT archivo, 'polizas' AS tabla, count(*) AS filas,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polizas q WHERE q.archivo = p.archivo)) AS filas_repetidas
  FROM polizas p GROUP BY archivo
  UNION ALL
  SELECT archivo, 'siniestros', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM siniestros q WHERE q.archivo = s.archivo))
  FROM siniestros s GROUP BY archivo
), keys AS (
  SELECT archivo, count(*) FILTER (n > 1) AS claves_repetidas FROM (
    SELECT archivo, poliza_id, count(*) AS n FROM polizas WHERE NOT {blank('poliza_id')} GROUP BY ALL
    UNION ALL SELECT archivo, siniestro_id, count(*) FROM siniestros WHERE NOT {blank('siniestro_id')} GROUP BY ALL
  ) GROUP BY archivo
)
SELECT f.archivo, f.tabla, (SELECT any_value(fecha_proceso) FROM files WHERE ruta = f.archivo) AS fecha_proceso,
  CAST(f.filas AS BIGINT) AS filas, CAST(f.filas_repetidas AS BIGINT) AS filas_repetidas,
  CAST(coalesce(k.claves_repetidas, 0) AS BIGINT) AS claves_repetidas
FROM per_file f LEFT JOIN keys k USING (archivo)
"""

MISSING_COLUMNS_SQL = PRELUDE + f"""
, req AS (
  SELECT 'polizas' AS tabla, unnest({lst(C.POLICY_REQUIRED)}) AS columna,
         unnest(range(1, {len(C.POLICY_REQUIRED) + 1})) AS posicion
  UNION ALL
  SELECT 'siniestros', unnest({lst(C.CLAIM_REQUIRED)}), unnest(range(1, {len(C.CLAIM_REQUIRED) + 1}))
)
SELECT f.ruta AS archivo, f.tabla, f.fecha_proceso, r.columna, CAST(r.posicion AS INTEGER) AS posicion
FROM files f JOIN req r ON r.tabla = f.tabla
WHERE NOT list_contains(f.encabezado, r.columna)
"""

HEADER_VARIANTS_SQL = PRELUDE + """
SELECT tabla, encabezado, CAST(count(*) AS BIGINT) AS archivos,
  min(fecha_proceso) AS primera_fecha, max(fecha_proceso) AS ultima_fecha
FROM files GROUP BY tabla, encabezado
"""

LATE_FILES_SQL = PRELUDE + """
SELECT ruta, tabla, fecha_proceso, llegada,
  CAST(floor(date_diff('microsecond', CAST(fecha_proceso + 1 AS TIMESTAMP) + INTERVAL 2 HOUR,
                       CAST(timezone('UTC', llegada) AS TIMESTAMP)) / 60000000) AS BIGINT) AS retraso_min
FROM files
WHERE CAST(timezone('UTC', llegada) AS TIMESTAMP) > CAST(fecha_proceso + 1 AS TIMESTAMP) + INTERVAL 2 HOUR
"""

BATCH_MANIFEST_SQL = PRELUDE + """
SELECT fecha_proceso,
  min(ruta) FILTER (tabla = 'polizas') AS archivo_polizas,
  min(ruta) FILTER (tabla = 'siniestros') AS archivo_siniestros,
  coalesce(bool_or(tabla = 'polizas' AND len(encabezado) > 0), false)
    AND coalesce(bool_or(tabla = 'siniestros' AND len(encabezado) > 0), false) AS completo,
  max(llegada) AS ultima_llegada
FROM files GROUP BY fecha_proceso
"""

DAILY_QUALITY_TREND_SQL = f"""
WITH q AS ({QUALITY_SCORE_SQL})
SELECT a.fecha_proceso, a.tasa_error, avg(b.tasa_error) AS media_7d, CAST(count(*) AS INTEGER) AS dias,
  a.tasa_error > avg(b.tasa_error) AS sobre_media
FROM q a JOIN q b ON b.fecha_proceso BETWEEN a.fecha_proceso - 6 AND a.fecha_proceso
GROUP BY a.fecha_proceso, a.tasa_error
"""

DROPPED_CLAIM_FILES_SQL = f"""
WITH late AS ({LATE_FILES_SQL})
SELECT l.ruta, l.fecha_proceso, l.llegada, l.retraso_min,
  CAST((SELECT count(*) FROM siniestros s WHERE s.archivo = l.ruta) AS BIGINT) AS filas
FROM late l WHERE l.tabla = 'siniestros' AND l.retraso_min > 24 * 60
"""
