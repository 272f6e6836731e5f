"""Report jobs with their standard parameters, and the report suite."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.ledger import Ledger
from tally.operators import balances as B
from tally.operators import reports as R
from tally.operators.payments import recurring_payments
from tally.plans.common import open_ledger
from tally.plans.publish import publish
from tally.session import run_dir

# Standard parameters of the scheduled reports.
LARGE_EXPENSE_OVER = Decimal("100000.00")
LARGE_EXPENSE_START = dt.date(2026, 7, 1)
LARGE_EXPENSE_END = dt.date(2026, 8, 1)
ACTIVITY_USER_ID = 2
STATEMENT_ACCOUNT_ID = 4
TOP_K = 3
RECENT_N = 25


def email_of(ledger: Ledger, user_id: int):
    """The email of one user, as a scalar subquery (evaluated inside the plan)."""
    return ledger.users.where(F.col("id") == F.lit(user_id)).select(F.max("email")).scalar()


def suite(ledger: Ledger) -> dict[str, DataFrame]:
    """The eleven reports over one snapshot, by name."""
    return {
        "large_expenses": R.large_expenses(ledger, LARGE_EXPENSE_OVER, LARGE_EXPENSE_START, LARGE_EXPENSE_END),
        "recent_activity": R.recent_activity(ledger, RECENT_N),
        "user_activity": R.user_activity(ledger, email_of(ledger, ACTIVITY_USER_ID)),
        "spend_by_category": R.spend_by_category(ledger),
        "monthly_cash_flow": R.monthly_cash_flow(ledger),
        "above_average_accounts": R.above_average_accounts(ledger),
        "running_balance": R.running_balance(ledger, STATEMENT_ACCOUNT_ID),
        "top_categories": R.top_categories(ledger, TOP_K),
        "category_usage": R.category_usage(ledger),
        "users_without_accounts": R.users_without_accounts(ledger),
        "balance_drift": B.balance_drift(ledger),
    }


def large_expenses_job(spark: SparkSession, root: str) -> DataFrame:
    return suite(open_ledger(spark, root))["large_expenses"]


def labelled_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return R.labelled_transactions(open_ledger(spark, root))


def recent_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return suite(open_ledger(spark, root))["recent_activity"]


def user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return suite(open_ledger(spark, root))["user_activity"]


def spend_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return R.spend_by_category(open_ledger(spark, root))


def monthly_cash_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_cash_flow(open_ledger(spark, root))


def restated_months_job(spark: SparkSession, root: str) -> DataFrame:
    return R.restated_months(open_ledger(spark, root))


def above_average_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return R.above_average_accounts(open_ledger(spark, root))


def running_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return suite(open_ledger(spark, root))["running_balance"]


def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_categories(open_ledger(spark, root), TOP_K)


def category_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return R.category_usage(open_ledger(spark, root))


def users_without_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return R.users_without_accounts(open_ledger(spark, root))


def recurring_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return recurring_payments(open_ledger(spark, root))


def report_suite_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all eleven reports on one snapshot and write each to its own folder.

    The four tables are read once and every report is built from those same
    DataFrames, whose file listings are fixed when they are created, so all
    reports see one snapshot of the files. Each report is written to
    `<out>/<report>.parquet`, then the completion marker. Each write counts
    its rows as it goes (an observed metric), so the returned table (report,
    row_count) needs no second pass over the written reports.
    """
    ledger = open_ledger(spark, root)
    out = out or run_dir(spark, "report_suite")
    observed, counters = {}, {}
    for name, df in suite(ledger).items():
        counters[name] = Observation(name)
        observed[name] = df.observe(counters[name], F.count(F.lit(1)).alias("rows"))
    publish(spark, observed, out, note="report_suite")
    counts = [(name, int(c.get["rows"])) for name, c in counters.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint").orderBy("report")
