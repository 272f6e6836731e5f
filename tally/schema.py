"""Declared schemas of the ledger tables and the two logs.

Ids are BIGINT, money is DECIMAL(12,2), `transaction_date` is a DATE and the
ledger's `created_at` columns are timestamps without zone holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("description", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
])

# Table name -> declared schema. The transactions table is stored as
# `ledger_transactions`.
LEDGER_TABLES = {
    "users": USERS,
    "accounts": ACCOUNTS,
    "categories": CATEGORIES,
    "ledger_transactions": TRANSACTIONS,
}

# Enumerations of the declared CHECK constraints.
ROLES = ("user", "admin")
ACCOUNT_TYPES = ("cash", "bank", "e-wallet")
CATEGORY_TYPES = ("income", "expense")
TRANSACTION_TYPES = ("income", "expense", "transfer")

# Length limits of the declared VARCHAR columns, in characters.
USER_NAME_MAX = 100
EMAIL_MAX = 255
ACCOUNT_NAME_MAX = 100
CATEGORY_NAME_MAX = 60
DESCRIPTION_MAX = 500
AMOUNT_MAX = "9999999999.99"


class SchemaMismatch(ValueError):
    """A table lacks a declared column, has an extra one or a wrong type."""


def check_schema(df: DataFrame, table: str, declared: T.StructType,
                 partition_columns: tuple[str, ...] = ()) -> DataFrame:
    """Raise on the first column that differs from `declared`; else return the
    table projected to the declared columns in declared order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}.{field.name}: missing column")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}.{field.name}: expected {field.dataType.simpleString()}, "
                f"found {actual[field.name].simpleString()}"
            )
    declared_names = set(declared.fieldNames())
    for name in actual:
        if name not in declared_names and name not in partition_columns:
            raise SchemaMismatch(f"{table}.{name}: unexpected column")
    return df.select(*declared.fieldNames())
