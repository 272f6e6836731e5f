"""Balance jobs: movements, balances from history, reconciliation and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.functions.money import BalanceRule
from tally.operators import balances as B
from tally.plans.common import open_ledger
from tally.plans.publish import publish
from tally.session import run_dir

# The alternative rounding rule: each movement to whole currency units.
WHOLE_UNITS = BalanceRule(scale=0)


def signed_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return B.signed_movements(open_ledger(spark, root))


def account_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return B.account_balances(open_ledger(spark, root))


def month_end_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return B.month_end_balances(open_ledger(spark, root))


def reconcile_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return B.reconcile_balances(open_ledger(spark, root))


def balance_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return B.balance_drift(open_ledger(spark, root))


def custom_balance_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return B.account_balances(open_ledger(spark, root).with_rule(WHOLE_UNITS))


def recalculate_balances_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite every stored balance from history; write the corrected
    accounts table with the correction report and return the report."""
    ledger = open_ledger(spark, root)
    report, accounts = B.recalculate_balances(ledger)
    out = out or run_dir(spark, "recalculate_balances")
    publish(spark, {"accounts": accounts, "recalculation": report}, out, note="recalculate_balances")
    return spark.read.parquet(f"{out}/recalculation.parquet")
