"""Physical plans: filters and column pruning reach the scan, no Python
runs in the report plans, and no window runs over all facts in one task."""

import re

import pytest

from tally.operators import reports as R
from tally.plans.common import open_ledger
from tally.plans.reports import suite


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata untruncated."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def ledger(spark, sf0001):
    return open_ledger(spark, sf0001)


def test_report_plans_stay_in_the_jvm(ledger):
    for name, df in suite(ledger).items():
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_filters_reach_the_scan(ledger):
    text = plan_text(R.large_expenses(ledger))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for column in ("type", "amount", "transaction_date"):
        assert column in pushed


def test_windows_are_partitioned(ledger):
    for df in (R.running_balance(ledger), R.top_categories(ledger)):
        text = plan_text(df)
        windows = re.findall(r"\(\d+\) Window\n(?:Input.*\n)?Arguments: (.*)", text)
        assert windows
        for args in windows:
            # Arguments: [functions], [partition columns], [order]; no partition
            # columns would gather all rows in one task
            partition = args.rsplit("], [", 2)[1]
            assert partition.strip(), args


def test_account_filter_reaches_the_scan_below_the_windows(ledger):
    text = plan_text(R.running_balance(ledger, 4))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and all("EqualTo(account_id,4)" in p for p in pushed)
