"""The four ledger tables read from a relational database over JDBC.

Each table is read in parallel ranges of its `id` column: the bounds come
from one `min(id), max(id)` query per table, pushed down to the database, and
Spark issues one range query per partition. Columns are cast to the declared
types (databases report ids and money in their own numeric types), and a
missing column fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.ledger import Ledger

# Stored name of each ledger table in the database.
DATABASE_TABLES = {"users": "users", "accounts": "accounts", "categories": "categories",
                   "ledger_transactions": "transactions"}


def range_options(lower: int | None, upper: int | None, partitions: int) -> dict[str, str]:
    """Options splitting `id` in [lower, upper] into at most `partitions`
    ranges; an empty table (no bounds) is read in one piece. Rows outside the
    bounds still land in the first or last range, so nothing is lost if rows
    arrive between the bounds query and the read."""
    if lower is None or upper is None:
        return {}
    n = max(1, min(partitions, upper - lower + 1))
    return {"partitionColumn": "id", "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(n)}


def _bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple:
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).collect()[0]
    return (None if row[0] is None else int(row[0]), None if row[1] is None else int(row[1]))


def read_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
               partitions: int) -> DataFrame:
    table = DATABASE_TABLES[name]
    lo, hi = _bounds(spark, url, table, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in {**properties, **range_options(lo, hi, partitions)}.items():
        reader = reader.option(k, v)
    df = reader.load()
    declared = S.LEDGER_TABLES[name]
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name not in lower]
    if missing:
        raise S.SchemaMismatch(f"{name}.{missing[0]}: missing column")
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_jdbc_ledger(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                     partitions: int = 64) -> Ledger:
    """The ledger read from the database at `url` (driver, user and password
    go in `properties`), each table in up to `partitions` id ranges."""
    props = dict(properties or {})
    frames = {name: read_table(spark, url, name, props, partitions) for name in S.LEDGER_TABLES}
    return Ledger(frames["users"], frames["accounts"], frames["categories"], frames["ledger_transactions"])
