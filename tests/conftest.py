import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[*]")
         .appName("tally-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.python.sql.dataFrameDebugging.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    from tally import configure
    configure(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(root: str, tables=("users", "accounts", "categories", "ledger_transactions",
                            "api_requests", "login_attempts")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted(spark_rows, key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {list(sa - sb)[:3]}; "
                   f"only sql: {list(sb - sa)[:3]}")


def frame(spark, schema, rows):
    """A DataFrame of `rows` (tuples in declared column order) with a declared schema."""
    return spark.createDataFrame(rows, schema)


def small_ledger(spark, users=(), accounts=(), categories=(), transactions=()):
    """A ledger built from literal rows, for exact cases."""
    from tally import schema as S
    from tally.ledger import Ledger
    return Ledger(frame(spark, S.USERS, list(users)), frame(spark, S.ACCOUNTS, list(accounts)),
                  frame(spark, S.CATEGORIES, list(categories)), frame(spark, S.TRANSACTIONS, list(transactions)))
