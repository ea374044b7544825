"""Typed rows from raw field text, tagged with their batch date.

Text columns keep their exact text except blanks, which become null. Amounts become the
number they spell and dates the ISO date they name; anything else becomes null, so a bad
value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import batch_date, blank_to_null, iso_date, to_number
from claimflow.sources.tables import ensure_columns


def _typed(raw: DataFrame, table: str) -> DataFrame:
    raw = ensure_columns(raw, table)
    amounts = set(C.AMOUNT_COLUMNS[table])
    dates = set(C.DATE_COLUMNS[table])
    cols = [batch_date("archivo").alias("fecha_proceso")]
    for name in C.DATA_COLUMNS[table]:
        if name in amounts:
            cols.append(to_number(name).alias(name))
        elif name in dates:
            cols.append(iso_date(name).alias(name))
        else:
            cols.append(blank_to_null(name).alias(name))
    cols.append(F.col("archivo"))
    return raw.select(*cols)


def typed_policies(raw: DataFrame) -> DataFrame:
    """Policy rows: fecha_proceso, the eight contract columns, canal and archivo."""
    return _typed(raw, C.POLICY_TABLE)


def typed_claims(raw: DataFrame) -> DataFrame:
    """Claim rows: fecha_proceso, the six contract columns and archivo."""
    return _typed(raw, C.CLAIM_TABLE)
