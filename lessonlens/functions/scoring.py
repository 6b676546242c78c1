"""Numeric expressions: safe division, rounding, tiers, labels, categories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Completion points: (share strictly above, points), checked in this order.
COMPLETION_TIERS: tuple[tuple[float, int], ...] = ((0.9, 10), (0.5, 4), (0.25, 2))

# Country codes kept as their own group when grouping trial countries.
KEPT_COUNTRIES = ("GB", "US", "IN", "UNKNOWN")

# Codes grouped as EUROPE.  Greece is listed as EL, so GR falls into OTHER.
EUROPE_COUNTRIES = (
    "BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT", "CY", "LV", "LT",
    "LU", "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI", "SK", "FI", "SE", "CH", "IS", "NO",
    "LI", "EU",
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Floating-point ``a / b``; null for a zero or null divisor, never an error."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half up at ``scale`` decimals, on the value's shortest decimal form."""
    return F.round(_col(c), scale)


def square_root(c: ColumnOrName) -> Column:
    """Square root as a double: NaN for negatives, null for null."""
    return F.sqrt(_col(c).cast("double"))


def cast_to(c: ColumnOrName, dtype: str) -> Column:
    """Cast that yields null on unparseable input instead of failing."""
    return _col(c).try_cast(dtype)


def plain_int(c: ColumnOrName, dtype: str = "int") -> Column:
    """Text that is a plain decimal integer (optional leading minus) as a number.

    Anything else -- spaces, signs other than a leading minus, decimals, words
    such as ``ABS`` -- gives null.
    """
    s = _col(c)
    return F.when(s.rlike("\\A-?[0-9]+\\z"), s.try_cast(dtype))


def tier_points(share: ColumnOrName,
                tiers: Sequence[tuple[float, int]] = COMPLETION_TIERS,
                default: int = 0) -> Column:
    """Points for a share: the first tier whose threshold it strictly exceeds."""
    s = _col(share)
    expr = None
    for threshold, points in tiers:
        expr = (F.when(s > threshold, F.lit(points)) if expr is None
                else expr.when(s > threshold, F.lit(points)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def binary_label(predicate: Column, if_true: int = 1) -> Column:
    """``if_true`` when the predicate holds, the other label otherwise (null included)."""
    return F.when(predicate, F.lit(if_true)).otherwise(F.lit(1 - if_true))


def country_group(c: ColumnOrName, keep: Iterable[str] = KEPT_COUNTRIES,
                  groups: dict[str, Iterable[str]] | None = None,
                  default: str = "OTHER") -> Column:
    """Map country codes to groups by exact match; everything else to ``default``."""
    s = _col(c)
    groups = {"EUROPE": EUROPE_COUNTRIES} if groups is None else groups
    expr = F.when(s.isin(list(keep)), s)
    for name, codes in groups.items():
        expr = expr.when(s.isin(list(codes)), F.lit(name))
    return expr.otherwise(F.lit(default))
