"""Exact money: signed effects, rounding scale and exactly rounded averages."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tally.functions.money import BalanceRule, rounded_ratio
from tally.operators import balances as B
from tests.conftest import small_ledger

T0 = dt.datetime(2026, 1, 1, 9, 0)
DAY = dt.date(2026, 1, 5)


def _tx(i, acc, typ, amount, cat=None):
    return (i, acc, cat, typ, D(amount), None, DAY, T0)


def test_rounded_ratio_rounds_once(spark):
    # 10,000 rows of 1.01 and 10,001 of 1.00: the exact mean is 1.00499..., so 1.00;
    # rounding an already rounded average would give 1.01.
    df = spark.createDataFrame([(D("20101.00"), 20001)], "total decimal(22,2), n long")
    got = df.select(rounded_ratio(F.col("total"), F.col("n")).alias("r")).first().r
    assert got == D("1.00")


@pytest.mark.parametrize("total,n,want", [
    ("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"), ("10.00", 3, "3.33"), ("-10.00", 3, "-3.33"),
    ("0.00", 5, "0.00"), ("1.01", 1, "1.01")])
def test_rounded_ratio_half_away_from_zero(spark, total, n, want):
    df = spark.createDataFrame([(D(total), n)], "total decimal(22,2), n long")
    assert df.select(rounded_ratio(F.col("total"), F.col("n")).alias("r")).first().r == D(want)


def test_signed_effects_and_empty_history(spark):
    ledger = small_ledger(
        spark,
        accounts=[(1, 1, "a", "cash", D("0.00"), T0), (2, 1, "b", "bank", D("5.00"), T0)],
        transactions=[_tx(1, 1, "income", "10.49"), _tx(2, 1, "expense", "3.20", 7),
                      _tx(3, 1, "transfer", "99.99"), _tx(3, 1, "transfer", "99.99")])
    got = {r.account_id: (r.computed_balance, r.transaction_count)
           for r in B.account_balances(ledger).collect()}
    assert got == {1: (D("7.29"), 4), 2: (D("0.00"), 0)}


def test_scale_zero_rounds_each_movement_then_the_sum(spark):
    ledger = small_ledger(
        spark, accounts=[(1, 1, "a", "cash", D("0.00"), T0)],
        transactions=[_tx(1, 1, "income", "10.49"), _tx(2, 1, "income", "0.50"), _tx(3, 1, "expense", "0.50")])
    got = B.account_balances(ledger.with_rule(BalanceRule(scale=0))).first()
    # 10 + 1 - 1 (half away from zero on both signs)
    assert got.computed_balance == D("10.00")


def test_unknown_type_fails_the_default_rule(spark):
    ledger = small_ledger(spark, accounts=[(1, 1, "a", "cash", D("0.00"), T0)],
                          transactions=[_tx(1, 1, "Income", "1.00")])
    with pytest.raises(Exception, match="unknown transaction type"):
        B.account_balances(ledger).collect()
    # the drift report counts it as no movement instead
    assert B.balance_drift(ledger).count() == 0
