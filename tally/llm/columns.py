"""Column expressions and row numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Texts of ASCII alone, where that is
    what `lower` does, take the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash128(value: Column) -> Column:
    """Two independently seeded 64-bit hashes of one value."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(7), value).alias("b"))


def number_rows(df: DataFrame, group: list[str], cell: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each `group` from 0 without gaps, in `cell` order.

    A group may hold any share of the table, so no task ever sees a whole one:
    rows are numbered inside their (group, cell) and moved up by the number of
    rows in the group's earlier cells. Only the small table of cell counts is
    windowed by group. Group and cell columns must not be null.
    """
    keys = [*group, cell]
    counts = df.groupBy(*keys).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__at", F.row_number().over(inside) - 1)
            .join(counts, keys)
            .withColumn(name, (F.col("__at") + F.col("__before")).cast("long"))
            .drop("__at", "__before"))
