"""Typed access to JSON request bodies, keeping each member's presence and
JSON type.

A body is parsed once into a VARIANT. A typed struct cannot tell an absent
member from a JSON null, and a plain cast would turn the string "12.50" or the
number 10.555 into a valid amount, so every rule here looks at the member's
JSON type first and only then at its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a document (space, tab, line feed, carriage return).
_JSON_OBJECT_TEXT = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*\z"

# Largest magnitude a DECIMAL(12,2) holds.
MONEY_MAX = "9999999999.99"

# Variant scalar type names that hold JSON numbers.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")

# Characters JavaScript's String.prototype.trim removes: the ASCII spaces and
# line ends, no-break space, ogham space mark, the en quad to hair space block,
# line and paragraph separators, narrow no-break space, medium mathematical
# space, ideographic space and the byte order mark.
JS_WHITESPACE = "\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null.

    Duplicate keys resolve to the last value (session setting
    `spark.sql.variant.allowDuplicateKeys`), as JSON.parse does."""
    v = F.try_parse_json(body)
    return F.when(body.rlike(_JSON_OBJECT_TEXT)
                  & F.schema_of_variant(v).startswith("OBJECT"), v)


def positive_bigint(text: Column) -> Column:
    """`text` as a BIGINT when it is a string of digits naming a number above 0
    that a BIGINT holds; else null."""
    n = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.when(n > 0, n)


def member_names(body: Column) -> Column:
    """Top-level member names in ascending binary order, without repeats."""
    return F.array_sort(F.array_distinct(F.json_object_keys(body)))


class Body:
    """Rules over one parsed object body `obj` and its member names `sent`."""

    def __init__(self, obj: Column, sent: Column):
        self.obj = obj
        self.sent = sent

    def present(self, name: str) -> Column:
        return F.coalesce(F.array_contains(self.sent, F.lit(name)), F.lit(False))

    def raw(self, name: str) -> Column:
        return F.variant_get(self.obj, f"$.{name}", "variant")

    def kind(self, name: str) -> Column:
        return F.schema_of_variant(self.raw(name))

    def is_null(self, name: str) -> Column:
        """Present with the JSON value null."""
        return self.present(name) & F.coalesce(F.is_variant_null(self.raw(name)), F.lit(False))

    def is_string(self, name: str) -> Column:
        return self.present(name) & (self.kind(name) == "STRING")

    def string(self, name: str) -> Column:
        return F.when(self.is_string(name), F.variant_get(self.obj, f"$.{name}", "string"))

    def is_number(self, name: str) -> Column:
        k = self.kind(name)
        return self.present(name) & (k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL"))

    def number(self, name: str) -> Column:
        """The member as DECIMAL(38,10) when it is a JSON number in range. One
        with more decimals never reads as a rounder number than it is: it becomes
        a billionth more, so 10.00000000001 is no amount of 10.00."""
        n = F.try_variant_get(self.obj, f"$.{name}", "decimal(38,10)")
        text = F.try_variant_get(self.obj, f"$.{name}", "string")
        finer = text.rlike(r"\.\d{10}\d*[1-9]|[1-9.]\d*[eE]-") & (n == F.round(n, 2))
        n = F.when(finer, n + F.lit("0.000000001").cast("decimal(10,9)")).otherwise(n)
        return F.when(self.is_number(name), n.cast("decimal(38,10)"))

    def money(self, name: str) -> Column:
        """The member as DECIMAL(12,2) when it is a JSON number that fits
        exactly (at most two decimals, within the column's range), else null.
        Rows with other amounts are rejected by validation; this keeps the
        cast of those rows from failing the whole job."""
        n = self.number(name)
        fits = (F.abs(n) <= F.lit(MONEY_MAX).cast("decimal(38,10)")) & (n == F.round(n, 2))
        return F.when(fits, n.cast("decimal(12,2)"))

    def positive_id(self, name: str, accept_numeric_string: bool = True) -> Column:
        """The member as a positive BIGINT when it is an integral JSON number
        above 0, or (optionally) a string of digits naming one; else null."""
        n = self.number(name)
        from_number = F.when((n == F.floor(n)) & (n > 0) & (n <= F.lit(9223372036854775807)),
                             n.cast("bigint"))
        if not accept_numeric_string:
            return from_number
        return F.coalesce(from_number, positive_bigint(self.string(name)))


def blank_after_trim(text: Column) -> Column:
    """Empty after removing leading and trailing JavaScript white space."""
    return text.rlike(f"^[{JS_WHITESPACE}]*\\z")
