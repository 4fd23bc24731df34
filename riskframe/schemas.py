"""Declared source tables: column types and load-time rules.

These declarations drive reading raw files (columns bind by lower-cased
name), the constraint report and the validated reload.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    uuid: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    # Columns used as join keys although the table declares no key:
    # (column, case_insensitive).
    join_keys: tuple[tuple[str, bool], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()

TRANSACTIONS = Table(
    "transactions",
    (
        Column("currency", S, False, 3),
        Column("amount", L, False),
        Column("state", S, False, 25),
        Column("created_date", TS, False),
        Column("merchant_category", S, True, 100),
        Column("merchant_country", S, True, 3),
        Column("entry_method", S, False, 4),
        Column("user_id", S, False, uuid=True),
        Column("type", S, False, 20),
        Column("source", S, False, 20),
        Column("id", S, False, uuid=True),
        Column("amount_usd", D),
    ),
    key="id",
)

USERS = Table(
    "users",
    (
        Column("id", S, False, uuid=True),
        Column("has_email", I, False),
        Column("phone_country", S, True, 300),
        Column("is_fraudster", B, False),
        Column("terms_version", DT),
        Column("created_date", TS, False),
        Column("state", S, False, 25),
        Column("country", S, True, 2),
        Column("birth_year", I),
        Column("kyc", S, True, 20),
        Column("failed_sign_in_attempts", I),
    ),
    key="id",
)

FRAUDSTERS = Table("fraudsters", (Column("user_id", S, False, uuid=True),), key="user_id")

CURRENCY_DETAILS = Table(
    "currency_details",
    (Column("ccy", S, False, 10), Column("exponent", I), Column("is_crypto", B, False)),
    key="ccy",
)

COUNTRIES = Table(
    "countries",
    (
        Column("code", S, True, 2),
        Column("name", S, True, 80),
        Column("code3", S, True, 3),
        Column("numcode", I),
        Column("phonecode", I),
    ),
    join_keys=(("code", False), ("code3", True)),
)

SOURCE_TABLES = (TRANSACTIONS, USERS, FRAUDSTERS, CURRENCY_DETAILS, COUNTRIES)
BY_NAME = {t.name: t for t in SOURCE_TABLES}

# A UUID: 32 hex digits of any case, optionally hyphenated 8-4-4-4-12 and
# optionally wrapped in braces, with nothing else around it.
UUID_BODY = r"([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})"
UUID_REGEX = rf"\A(\{{{UUID_BODY}\}}|{UUID_BODY})\z"
