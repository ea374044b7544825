"""Reading rules for raw CSV field text, as Spark column expressions.

Landed files are kept as the exact text of each field. These helpers decide what a
cell means: blank (a null token), a number, an ISO date, and the batch date of a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as null (the pandas CSV reader's default null tokens). Case-sensitive;
# a single space is not among them.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Text that spells a decimal number, optionally signed, with an optional exponent.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Text shaped like an ISO calendar date.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Batch date in a flat file name: entrada/<tabla>_YYYYMMDD.csv
FLAT_NAME_DATE = r"_(\d{8})\.csv$"
# Batch date in a partition folder: entrada/fecha_proceso=YYYY-MM-DD/<tabla>.csv
FOLDER_DATE = r"fecha_proceso=(\d{4}-\d{2}-\d{2})/"

# Classes of an amount cell.
BLANK = "blank"
NUMBER = "numero"
UNREADABLE = "ilegible"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def blank_to_null(c: Column | str) -> Column:
    """The text itself, or null when it is blank."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def key_text(c: Column | str) -> Column:
    """Key text for comparisons where every blank value counts as one value (null)."""
    return blank_to_null(c)


def is_numeric(c: Column | str) -> Column:
    """True when the cell is non-blank text spelling a number (never null)."""
    # No null token spells a number.
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The double a numeric cell spells, else null. Never fails on bad text."""
    c = _col(c)
    return F.when(is_numeric(c), c.try_cast("double"))  # the cast skips spaces at both ends


def to_cents(c: Column | str) -> Column:
    """The amount a numeric cell spells, rounded half-up to the cent once, straight from its text."""
    c = _col(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(is_numeric(c), F.round(stripped.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)"))


def amount_class(c: Column | str) -> Column:
    """'blank', 'numero' or 'ilegible' (neither blank nor a number)."""
    c = _col(c)
    return (
        F.when(is_blank(c), F.lit(BLANK))
        .when(is_numeric(c), F.lit(NUMBER))
        .otherwise(F.lit(UNREADABLE))
    )


def iso_date(c: Column | str) -> Column:
    """The date of ISO text YYYY-MM-DD naming a real date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def batch_date(path: Column | str) -> Column:
    """Batch date named by a landed file path, in either layout."""
    path = _col(path)
    # Casts read ISO dates far faster than a date pattern does; every row of a table needs this.
    flat = F.regexp_replace(F.regexp_extract(path, FLAT_NAME_DATE, 1), r"(....)(..)(..)", "$1-$2-$3")
    return F.coalesce(flat.try_cast("date"), F.regexp_extract(path, FOLDER_DATE, 1).try_cast("date"))


def safe_rate(errors: Column | str, rows: Column | str) -> Column:
    """errors / rows as a double, 0 when there are no rows."""
    return F.coalesce(F.try_divide(_col(errors).cast("double"), _col(rows).cast("double")),
                      F.lit(0.0))


def rate_text(rate: Column | str) -> Column:
    """A rate as a percentage with two decimals, e.g. 0.03125 -> '3.12%'.

    The digits come from the exact binary value of 100 * rate, rounded half to even,
    as Python's ``'{:.2%}'`` prints it.
    """
    rate = _col(rate)
    return F.when(rate.isNotNull(),
                  F.concat(F.call_function("format_number", rate * F.lit(100.0), F.lit("0.00")),
                           F.lit("%")))
