"""Rendering enriched transactions as JSON text.

The JSON is assembled from built-in string functions so every member has the
exact form API clients expect: ids and money as JSON numbers (money in its
shortest decimal form, so 446500.00 is 446500 and 10.50 is 10.5), plain
'YYYY-MM-DD' dates, UTC timestamps with milliseconds and a trailing 'Z', and
explicit nulls. Strings are escaped by `to_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DATE_FORMAT = "yyyy-MM-dd"


def json_string(c: Column) -> Column:
    """`c` as a JSON string literal (escaped and quoted), or null."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]\z", 1)


def json_number(c: Column) -> Column:
    """An integer or decimal column as a JSON number in its shortest form,
    or null. Decimal text is exact; trailing zeros of the fraction go."""
    text = c.cast("string")
    trimmed = F.when(F.instr(text, ".") > 0,
                     F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")).otherwise(text)
    return F.coalesce(trimmed, F.lit("null"))


def json_date(c: Column) -> Column:
    return F.coalesce(F.concat(F.lit('"'), F.date_format(c, DATE_FORMAT), F.lit('"')), F.lit("null"))


def json_timestamp(c: Column) -> Column:
    """A timestamp holding UTC wall time as 'YYYY-MM-DDTHH:MM:SS.sssZ'
    (milliseconds, truncated)."""
    return F.coalesce(F.concat(F.lit('"'), F.date_format(c, TIMESTAMP_FORMAT), F.lit('"')), F.lit("null"))


def json_object(members: list[tuple[str, Column]]) -> Column:
    """A JSON object text from (name, rendered value) pairs, in order."""
    parts: list[Column] = []
    for i, (name, value) in enumerate(members):
        parts.append(F.lit(("{" if i == 0 else ",") + f'"{name}":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def nullable_object(struct_col: Column, members: list[tuple[str, Column]]) -> Column:
    return F.when(struct_col.isNull(), F.lit("null")).otherwise(json_object(members))


def transaction_json(enriched: DataFrame) -> DataFrame:
    """id and line (the JSON object text) for each enriched transaction."""
    cat, acc = F.col("category"), F.col("account")
    line = json_object([
        ("id", json_number(F.col("id"))),
        ("account_id", json_number(F.col("account_id"))),
        ("category_id", json_number(F.col("category_id"))),
        ("type", F.coalesce(json_string(F.col("type")), F.lit("null"))),
        ("amount", json_number(F.col("amount"))),
        ("description", F.coalesce(json_string(F.col("description")), F.lit("null"))),
        ("transaction_date", json_date(F.col("transaction_date"))),
        ("created_at", json_timestamp(F.col("created_at"))),
        ("category", nullable_object(cat, [
            ("id", json_number(cat["id"])),
            ("name", F.coalesce(json_string(cat["name"]), F.lit("null"))),
            ("type", F.coalesce(json_string(cat["type"]), F.lit("null")))])),
        ("account", nullable_object(acc, [
            ("id", json_number(acc["id"])),
            ("name", F.coalesce(json_string(acc["name"]), F.lit("null"))),
            ("type", F.coalesce(json_string(acc["type"]), F.lit("null"))),
            ("user_id", json_number(acc["user_id"]))])),
    ])
    return enriched.select("id", line.alias("line"))
