"""Building blocks for the DuckDB reference SQL of the jobs (reading rules as SQL text).

The reference SQL states, row by row and with no pre-aggregation, what each job returns.
It runs over the landed tables registered as views under their own names (``polizas``,
``siniestros``, ``archivos``, ``resumen_historico``, ``auditoria_historica``).
"""

from __future__ import annotations

from claimflow import contracts as C
from claimflow.functions.text import NULL_TOKENS, NUMERIC_PATTERN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def blank(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def text(x: str) -> str:
    return f"(CASE WHEN NOT {blank(x)} THEN {x} END)"


def number(x: str) -> str:
    return (f"(CASE WHEN NOT {blank(x)} AND regexp_full_match({x}, '{NUMERIC_PATTERN}') "
            f"THEN CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)")


def unreadable(x: str) -> str:
    return f"(NOT {blank(x)} AND NOT regexp_full_match({x}, '{NUMERIC_PATTERN}'))"


def iso(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_cast({x} AS DATE) END)")


def batch(path: str) -> str:
    return (f"coalesce(CAST(try_strptime(nullif(regexp_extract({path}, '_(\\d{{8}})\\.csv$', 1), ''), "
            f"'%Y%m%d') AS DATE), try_cast(nullif(regexp_extract({path}, "
            f"'fecha_proceso=(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1), '') AS DATE))")


def lst(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


POLICY_CELLS = ", ".join(C.POLICY_COLUMNS)
CLAIM_CELLS = ", ".join(C.CLAIM_COLUMNS)

# Common table expressions: dated files and rows, blank cells counted only in header
# columns, and orphan claims compared null-safely with the batch's policy keys.
PRELUDE = f"""
WITH files AS (
  SELECT *, {batch('ruta')} AS fecha_proceso FROM archivos
), pol AS (
  SELECT *, {batch('archivo')} AS fecha_proceso, row_number() OVER () AS rid FROM polizas
), cla AS (
  SELECT *, {batch('archivo')} AS fecha_proceso, row_number() OVER () AS rid FROM siniestros
), pol_cells AS (
  SELECT rid, archivo, fecha_proceso, unnest({lst(C.POLICY_COLUMNS)}) AS columna,
         unnest([{POLICY_CELLS}]) AS valor FROM pol
), cla_cells AS (
  SELECT rid, archivo, fecha_proceso, unnest({lst(C.CLAIM_COLUMNS)}) AS columna,
         unnest([{CLAIM_CELLS}]) AS valor FROM cla
), cells AS (
  SELECT 'polizas' AS tabla, * FROM pol_cells UNION ALL SELECT 'siniestros', * FROM cla_cells
), blank_cells AS (
  SELECT c.* FROM cells c JOIN files f ON f.ruta = c.archivo
  WHERE list_contains(f.encabezado, c.columna) AND {blank('c.valor')}
), header_blanks AS (
  SELECT tabla, fecha_proceso, archivo, columna, count(*) AS nulos FROM blank_cells GROUP BY ALL
), pol_keys AS (
  SELECT DISTINCT fecha_proceso, {text('poliza_id')} AS clave FROM pol
), cla_orphan AS (
  SELECT c.*, NOT EXISTS (
    SELECT 1 FROM pol_keys k
    WHERE k.fecha_proceso = c.fecha_proceso AND k.clave IS NOT DISTINCT FROM {text('c.poliza_id')}
  ) AS huerfano
  FROM cla c
), date_counts AS (
  SELECT d.fecha_proceso,
    coalesce((SELECT count(*) FROM pol p WHERE p.fecha_proceso = d.fecha_proceso), 0) AS filas_polizas,
    coalesce((SELECT count(*) FROM cla c WHERE c.fecha_proceso = d.fecha_proceso), 0) AS filas_siniestros,
    coalesce((SELECT sum(nulos) FROM header_blanks h WHERE h.fecha_proceso = d.fecha_proceso), 0) AS nulos,
    coalesce((SELECT count(*) FILTER ({number('suma_asegurada')} <= 0)
                   + count(*) FILTER ({number('prima_mensual')} <= 0)
              FROM pol p WHERE p.fecha_proceso = d.fecha_proceso), 0)
    + coalesce((SELECT count(*) FILTER ({number('monto_reclamado')} <= 0)
                FROM cla c WHERE c.fecha_proceso = d.fecha_proceso), 0) AS no_positivos,
    coalesce((SELECT count(*) FILTER (huerfano) FROM cla_orphan o
              WHERE o.fecha_proceso = d.fecha_proceso), 0) AS huerfanos
  FROM (SELECT fecha_proceso FROM pol UNION SELECT fecha_proceso FROM cla
        UNION SELECT fecha_proceso FROM files) d
)
"""
