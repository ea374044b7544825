"""Reproducible pseudo-random draws as column expressions.

Every draw hashes ``'<seed>:<tag>:<row id>'`` with MD5 and keeps the first 15 hex digits
(60 bits) as a BIGINT, so a row's values depend only on the seed and its id, never on
partitioning or task order, and the same rule can be stated in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = float(1 << 60)


def h(seed: int, tag: str, row_id: Column) -> Column:
    """60-bit hash of (seed, tag, row id) as a non-negative BIGINT."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def unit(seed: int, tag: str, row_id: Column) -> Column:
    """Uniform double in [0, 1)."""
    return h(seed, tag, row_id).cast("double") / F.lit(SCALE)


def uniform_int(seed: int, tag: str, row_id: Column, lo: int, hi: int) -> Column:
    """Uniform integer between ``lo`` and ``hi``, both included."""
    return F.lit(lo) + F.pmod(h(seed, tag, row_id), F.lit(hi - lo + 1))


def pick(seed: int, tag: str, row_id: Column, values: list[str]) -> Column:
    """Uniform pick from ``values``."""
    idx = F.pmod(h(seed, tag, row_id), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def chance(seed: int, tag: str, row_id: Column, p: float) -> Column:
    """True with probability ``p``."""
    return unit(seed, tag, row_id) < F.lit(p)


def uuid4(seed: int, tag: str, row_id: Column) -> Column:
    """A version-4 UUID in lower-case 8-4-4-4-12 hex form."""
    hx = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(h(seed, tag + ":variant", row_id), F.lit(4)) + 1).cast("int"), 1)
    return F.concat(
        F.substring(hx, 1, 8), F.lit("-"), F.substring(hx, 9, 4), F.lit("-4"),
        F.substring(hx, 14, 3), F.lit("-"), variant, F.substring(hx, 18, 3), F.lit("-"),
        F.substring(hx, 21, 12))


def padded_id(prefix: str, n: Column) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least 7 digits."""
    return F.format_string(prefix + "%07d", n.cast("long"))
