"""Types that fit all cells of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import blank_to_null, is_blank, is_numeric, iso_date, to_number

_WHOLE = r"^\s*[+-]?\d+\s*$"
#: The types in the order in which they are tried; text fits always.
TYPES = ["INT", "BIGINT", "DOUBLE", "DATE"]


def _whole(cell: Column, kind: str) -> Column:
    return F.when(cell.rlike(_WHOLE), F.regexp_replace(cell, r"^\s+|\s+$", "").try_cast(kind))


def column_type(cell: Column) -> Column:
    """An aggregate: the first type that fits every cell of a group that isn't blank; STRING if there is none."""
    fits = [_whole(cell, "int").isNotNull(), _whole(cell, "bigint").isNotNull(), is_numeric(cell), iso_date(cell).isNotNull()]
    kind = F.lit("STRING")
    for name, fit in reversed(list(zip(TYPES, fits))):
        kind = F.when(F.bool_and(F.when(~is_blank(cell), F.coalesce(fit, F.lit(False)))), name).otherwise(kind)
    return kind


def file_column_types(raw: DataFrame, columns: list[str]) -> DataFrame:
    """(archivo, columna, tipo) for every column of every file with rows, in one pass."""
    types = raw.groupBy("archivo").agg(F.array(*[
        F.struct(F.lit(c).alias("columna"), column_type(F.col(c)).alias("tipo")) for c in columns]).alias("tipos"))
    return types.select("archivo", F.explode("tipos").alias("t")).select("archivo", "t.columna", "t.tipo")


def with_inferred_types(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``raw`` with each column cast to the type that fits all its cells; blank cells become null."""
    kinds = raw.agg(*[column_type(F.col(c)).alias(c) for c in columns]).first()
    read = {"INT": lambda c: _whole(c, "int"), "BIGINT": lambda c: _whole(c, "bigint"), "DOUBLE": to_number,
            "DATE": iso_date, "STRING": blank_to_null}
    return raw.withColumns({c: read[kinds[c]](F.col(c)) for c in columns})
