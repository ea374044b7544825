"""Data-quality rules kept as a table: a new rule is a new row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import amount_class, is_blank, iso_date, to_number
from claimflow.functions.text import UNREADABLE

RULE_SCHEMA = "tabla string, columna string, regla string, valores array<string>"
#: When a cell that isn't blank fails, by the rule's name. ``presente`` is the one rule about blank cells.
FAILS: dict[str, Callable[[Column, list[str] | None], Column]] = {
    "numero": lambda cell, _: amount_class(cell) == UNREADABLE,
    "positivo": lambda cell, _: to_number(cell) <= 0,
    "fecha": lambda cell, _: iso_date(cell).isNull(),
    "lista": lambda cell, values: ~cell.isin(values or []),
}
PRESENT = "presente"
VALUE_LISTS = {
    (C.POLICY_TABLE, "producto"): C.PRODUCTS, (C.POLICY_TABLE, "estado"): C.POLICY_STATES,
    (C.POLICY_TABLE, "region"): C.REGIONS, (C.CLAIM_TABLE, "tipo_siniestro"): C.CLAIM_TYPES,
    (C.CLAIM_TABLE, "estado"): C.CLAIM_STATES,
}


def default_rules(spark: SparkSession) -> DataFrame:
    """The feed's own columns, types and value lists as rules."""
    rows = []
    for table in (C.POLICY_TABLE, C.CLAIM_TABLE):
        rows += [(table, c, PRESENT, None) for c in C.REQUIRED_COLUMNS[table]]
        rows += [(table, c, rule, None) for c in C.AMOUNT_COLUMNS[table] for rule in ("numero", "positivo")]
        rows += [(table, c, "fecha", None) for c in C.DATE_COLUMNS[table]]
    rows += [(table, column, "lista", values) for (table, column), values in VALUE_LISTS.items()]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def _failed(raw: DataFrame, rule) -> Column:
    cell = F.col(rule.columna) if rule.columna in raw.columns else F.lit(None).cast("string")
    if rule.regla == PRESENT:
        return is_blank(cell)
    if rule.regla not in FAILS:
        raise ValueError(f"unknown rule {rule.regla!r}; known: {', '.join([PRESENT, *FAILS])}")
    return ~is_blank(cell) & F.coalesce(FAILS[rule.regla](cell, rule.valores), F.lit(False))


def check_rules(raw: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Rows and failures per batch date and rule.

    ``raw`` has the raw rows of each table with ``fecha_proceso``. All rules of a table become one aggregate, so that its
    rows are read once, however many rules there are. A column that a table lacks is blank.
    """
    asked = rules.select("tabla", "columna", "regla", "valores").distinct().collect()  # as many as people have written
    unknown = {rule.tabla for rule in asked} - set(raw)
    if unknown:
        raise ValueError(f"rules for unknown tables: {', '.join(sorted(map(str, unknown)))}")
    found = None
    for table, rows in raw.items():
        own = [rule for rule in asked if rule.tabla == table]
        if not own:
            continue
        counts = rows.groupBy("fecha_proceso").agg(
            F.count(F.lit(1)).alias("filas"), F.array(*[F.count_if(_failed(rows, rule)) for rule in own]).alias("fallos"))
        named = F.array(*[F.struct(*[F.lit(rule[c]).alias(c) for c in ("tabla", "columna", "regla")]) for rule in own])
        long = counts.select("fecha_proceso", "filas", F.explode(F.arrays_zip(named.alias("r"), "fallos")).alias("x")).select(
            "fecha_proceso", "x.r.tabla", "x.r.columna", "x.r.regla", "filas", "x.fallos")
        found = long if found is None else found.unionByName(long)
    if found is None:
        raise ValueError("no rule given")
    return found
