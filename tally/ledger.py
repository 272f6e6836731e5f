"""The ledger: four tables read as one snapshot, plus the balance rule."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions.money import DEFAULT_RULE, BalanceRule


@dataclass(frozen=True)
class Ledger:
    """Users, accounts, categories and transactions of one snapshot."""

    users: DataFrame
    accounts: DataFrame
    categories: DataFrame
    transactions: DataFrame
    rule: BalanceRule = DEFAULT_RULE
    # The last id ever given out in each table, where a snapshot recorded it.
    last_ids: dict[str, int] | None = None

    def last_id(self, table: str) -> Column:
        """The last id given out in `table`; the largest stored one if none is recorded."""
        known = (self.last_ids or {}).get(table)
        return F.lit(known) if known is not None else self.tables()[table].select(F.max("id")).scalar()

    def with_rule(self, rule: BalanceRule) -> "Ledger":
        return replace(self, rule=rule)

    def replace(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "accounts": self.accounts,
            "categories": self.categories,
            "ledger_transactions": self.transactions,
        }


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _by_month(df: DataFrame) -> bool:
    """Is `month` a folder partition and not a column of the files?"""
    return "month" in df.columns and all("/month=" in path for path in df.inputFiles())


def read_ledger(spark: SparkSession, root: str, register_views: bool = False,
                check: bool = True) -> Ledger:
    """Typed scan of the four tables under `root` (`<root>/<table>.parquet`).

    With `check`, a missing, extra or mistyped column raises `SchemaMismatch`
    naming the first table and column that differ. A `month` folder partition
    on the transactions (as written by the bulk load) is allowed and dropped.
    With `register_views`, the tables become temp views under their names.
    """
    frames = {}
    for name, declared in S.LEDGER_TABLES.items():
        df = read_table(spark, root, name)
        if check:
            parts = ("month",) if name == "ledger_transactions" and _by_month(df) else ()
            df = S.check_schema(df, name, declared, parts)
        frames[name] = df
    ledger = Ledger(frames["users"], frames["accounts"], frames["categories"],
                    frames["ledger_transactions"])
    if register_views:
        register(ledger)
    return ledger


def register(ledger: Ledger) -> None:
    """Expose the four tables to SQL users as temp views."""
    for name, df in ledger.tables().items():
        df.createOrReplaceTempView(name)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.check_schema(read_table(spark, root, "api_requests"), "api_requests", S.REQUESTS)


def read_login_attempts(spark: SparkSession, root: str) -> DataFrame:
    return S.check_schema(read_table(spark, root, "login_attempts"), "login_attempts",
                          S.LOGIN_ATTEMPTS)
