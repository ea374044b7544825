"""Column expressions shared by every operator (all JVM-side, no Python UDFs)."""

from claimflow.functions.text import (
    NULL_TOKENS,
    NUMERIC_PATTERN,
    amount_class,
    batch_date,
    blank_to_null,
    is_blank,
    is_numeric,
    iso_date,
    key_text,
    rate_text,
    safe_rate,
    to_cents,
    to_number,
)

__all__ = [
    "NULL_TOKENS", "NUMERIC_PATTERN", "amount_class", "batch_date", "blank_to_null",
    "is_blank", "is_numeric", "iso_date", "key_text", "rate_text", "safe_rate", "to_cents", "to_number",
]
