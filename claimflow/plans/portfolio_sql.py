"""DuckDB reference SQL for the portfolio, rule and file-type jobs, stated row by row."""

from __future__ import annotations

from claimflow.plans.quality_sql import BATCH_VERDICTS_SQL
from claimflow.plans.sqltext import CLAIM_CELLS, POLICY_CELLS, batch, blank, iso, lst, number, text, unreadable
from claimflow.plans.state_sql import POLICY_HISTORY_SQL, TYPED
from claimflow import contracts as C

CLAIMS_OVER_COVER_SQL = TYPED + """
SELECT p.poliza_id, any_value(p.producto) AS producto, any_value(p.suma_asegurada) AS suma_asegurada, count(*) AS siniestros,
  coalesce(sum(monto_reclamado) FILTER (c.estado = 'APROBADO'), 0) AS monto_aprobado,
  coalesce(sum(monto_reclamado) FILTER (c.estado = 'PENDIENTE'), 0) AS monto_pendiente,
  sum(monto_reclamado) - any_value(p.suma_asegurada) AS exceso
FROM pstate p JOIN cstate c ON c.poliza_id = p.poliza_id AND c.estado IN ('APROBADO', 'PENDIENTE')
WHERE p.suma_asegurada > 0
GROUP BY p.poliza_id HAVING sum(monto_reclamado) > any_value(p.suma_asegurada)
"""

PORTFOLIO_MOVEMENT_SQL = TYPED + f"""
, h AS (
  SELECT * FROM ({POLICY_HISTORY_SQL})
), days AS (
  SELECT fecha_proceso AS d, lag(fecha_proceso) OVER (ORDER BY fecha_proceso) AS antes FROM accepted
), known AS (
  SELECT poliza_id, producto, (SELECT min(valido_desde) FROM h WHERE h.poliza_id = s.poliza_id) AS inicio
  FROM pstate s WHERE producto IS NOT NULL
), active AS (
  SELECT d, h.poliza_id, any_value(prima_mensual) AS prima FROM days
  JOIN h ON valido_desde <= d AND (valido_hasta IS NULL OR valido_hasta > d) AND estado = 'ACTIVA' GROUP BY ALL
), flags AS (
  SELECT days.d, k.poliza_id, k.producto, k.inicio, a.prima, a.poliza_id IS NOT NULL AS ahora, b.poliza_id IS NOT NULL AS previa
  FROM days CROSS JOIN known k LEFT JOIN active a ON a.d = days.d AND a.poliza_id = k.poliza_id
  LEFT JOIN active b ON b.d = days.antes AND b.poliza_id = k.poliza_id
)
SELECT d AS fecha_proceso, producto, count(*) FILTER (previa) AS inicio, count(*) FILTER (ahora AND inicio = d) AS altas,
  count(*) FILTER (ahora AND inicio < d AND NOT previa) AS reactivadas, count(*) FILTER (previa AND NOT ahora) AS bajas,
  count(*) FILTER (ahora) AS fin, sum(prima) AS prima_fin
FROM flags GROUP BY d, producto
"""

SUMMARY_CLAIMS_BRIDGE_SQL = f"""
WITH ok AS (
  SELECT fecha_proceso FROM ({BATCH_VERDICTS_SQL}) v WHERE estado_final = 'VALIDO'
), p AS (
  SELECT {batch('archivo')} AS d, poliza_id, {text('producto')} AS producto FROM polizas WHERE NOT {blank('poliza_id')}
), c AS (
  SELECT row_number() OVER () AS id, {batch('archivo')} AS d, poliza_id, {number('monto_reclamado')} AS monto,
    {blank('siniestro_id')} OR {blank('poliza_id')} AS sin_clave FROM siniestros
), paired AS (
  SELECT c.id, c.d, c.monto, c.sin_clave, count(p.poliza_id) AS polizas, count(p.producto) AS veces
  FROM c LEFT JOIN p ON p.d = c.d AND p.poliza_id = c.poliza_id AND NOT c.sin_clave
  WHERE c.d IN (SELECT fecha_proceso FROM ok) GROUP BY ALL
)
SELECT d AS fecha_proceso, CASE WHEN sin_clave THEN 'sin_clave' WHEN polizas = 0 THEN 'sin_poliza' WHEN veces = 0 THEN 'sin_producto'
    WHEN veces = 1 THEN 'una_vez' ELSE 'varias_veces' END AS destino,
  count(*) AS filas, sum(monto) AS monto, sum(veces)::BIGINT AS filas_resumen, sum(monto * veces) FILTER (veces > 0) AS monto_resumen
FROM paired GROUP BY ALL
"""


def _checks() -> str:
    lists = {("polizas", "producto"): C.PRODUCTS, ("polizas", "estado"): C.POLICY_STATES, ("polizas", "region"): C.REGIONS,
             ("siniestros", "tipo_siniestro"): C.CLAIM_TYPES, ("siniestros", "estado"): C.CLAIM_STATES}
    parts = []
    for table in ("polizas", "siniestros"):
        for column in C.REQUIRED_COLUMNS[table]:
            fails = {"presente": blank(column)}
            if column in C.AMOUNT_COLUMNS[table]:
                fails |= {"numero": unreadable(column), "positivo": f"{number(column)} <= 0"}
            if column in C.DATE_COLUMNS[table]:
                fails["fecha"] = f"NOT {blank(column)} AND {iso(column)} IS NULL"
            if (table, column) in lists:
                fails["lista"] = f"NOT {blank(column)} AND NOT list_contains({lst(lists[table, column])}, {column})"
            parts += [f"SELECT {batch('archivo')} AS fecha_proceso, '{table}' AS tabla, '{column}' AS columna, '{rule}' AS regla, "
                      f"count(*) AS filas, count(*) FILTER ({test}) AS fallos FROM {table} GROUP BY 1" for rule, test in fails.items()]
    return "\nUNION ALL ".join(parts)


RULE_CHECK_SQL = _checks()

_WHOLE = "regexp_full_match(v, '\\s*[+-]?\\d+\\s*')"
FILE_SCHEMAS_SQL = f"""
WITH cells AS (
  SELECT archivo, unnest({lst(C.POLICY_COLUMNS)}) AS columna, unnest([{POLICY_CELLS}]) AS v FROM polizas
  UNION ALL SELECT archivo, unnest({lst(C.CLAIM_COLUMNS)}), unnest([{CLAIM_CELLS}]) FROM siniestros
), heads AS (
  SELECT ruta, unnest(encabezado) AS columna, generate_subscripts(encabezado, 1)::INTEGER AS posicion FROM archivos
)
SELECT ruta, columna, posicion, CASE WHEN count(v) = 0 THEN 'STRING'
    WHEN bool_and({_WHOLE} AND try_cast(trim(v) AS INTEGER) IS NOT NULL) THEN 'INT'
    WHEN bool_and({_WHOLE} AND try_cast(trim(v) AS BIGINT) IS NOT NULL) THEN 'BIGINT'
    WHEN bool_and({number('v')} IS NOT NULL) THEN 'DOUBLE' WHEN bool_and({iso('v')} IS NOT NULL) THEN 'DATE' ELSE 'STRING' END AS tipo
FROM heads LEFT JOIN (SELECT archivo AS ruta, columna, v FROM cells WHERE NOT {blank('v')}) USING (ruta, columna)
GROUP BY ruta, columna, posicion
"""
