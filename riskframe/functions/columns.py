"""Scalar column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schemas import UUID_REGEX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(c: str | Column) -> Column:
    """US cents to dollars; NULL stays NULL."""
    return _col(c) * F.lit(0.01)


def minor_units_to_usd(amount: str | Column, usd_per_unit: str | Column, exponent: str | Column) -> Column:
    """``amount * usd_per_unit * 10^-exponent``; NULL when any input is NULL."""
    return _col(amount) * _col(usd_per_unit) * F.pow(F.lit(10.0), -_col(exponent).cast("double"))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date (the monthly rate key)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def is_uuid(c: str | Column) -> Column:
    """True when the text is a UUID: 32 hex digits, optionally hyphenated
    8-4-4-4-12 and optionally in braces; NULL for NULL."""
    return _col(c).rlike(UUID_REGEX)


def normalise_uuid(c: str | Column) -> Column:
    """Lower-case, hyphenated form of a valid UUID; NULL otherwise."""
    digits = F.lower(F.regexp_replace(_col(c), r"[{}\-]", ""))
    canonical = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(is_uuid(c), canonical)


def hash_bucket(salt: str, key: str | Column, digits: int = 8) -> Column:
    """First ``digits`` hex digits of ``md5(salt + ':' + key)`` read as a bigint.

    md5 is identical in Spark and other engines, so seeded choices made with
    it are reproducible and independent of partitioning.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")
