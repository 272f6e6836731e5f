"""Loading and export: the bulk load's decisions and repeatability, JSON lines
and the JDBC range planning."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from tally.sources.jdbc import range_options
from tests.conftest import small_ledger

T0 = dt.datetime(2026, 3, 4, 5, 6, 7, 891234)
DAY = dt.date(2026, 3, 1)


@pytest.fixture
def raw(spark):
    # Made-up export with one break of each kind.
    return small_ledger(
        spark,
        users=[(1, "Ann", "ann@example.com", "h", "user", T0),
               (2, "Ann", "ann@example.com", "h", "user", T0),        # repeats user 1's email
               (3, None, "c@example.com", "h", "user", T0),           # name missing
               (4, "Dee", "d@example.com", "h", "Admin", T0)],        # role outside the two values
        accounts=[(10, 1, "Daily", "bank", D("999.00"), T0),
                  (11, 1, "Daily", "cash", D("0.00"), T0),            # repeats (user 1, Daily)
                  (12, 3, "Spare", "cash", D("0.00"), T0),            # owner quarantined
                  (13, 9, "Lost", "cash", D("0.00"), T0),             # owner missing
                  (14, 1, "Wallet", "crypto", D("0.00"), T0)],        # type outside the three
        categories=[(5, "Food", "expense"), (6, "Food", "expense"), (7, "Salary", "income")],
        transactions=[(1, 10, 5, "expense", D("10.00"), None, DAY, T0),
                      (1, 10, 5, "expense", D("10.00"), None, DAY, T0),   # identical copy: kept once
                      (2, 10, 7, "income", D("50.00"), None, DAY, T0),
                      (3, 10, 7, "income", D("5.00"), "a", DAY, T0),
                      (3, 10, 7, "income", D("6.00"), "b", DAY, T0),      # differing versions: dropped
                      (4, 11, 5, "expense", D("1.00"), None, DAY, T0),    # account quarantined
                      (5, 10, 6, "expense", D("1.00"), None, DAY, T0),    # category quarantined
                      (6, 10, None, "transfer", D("2.00"), None, DAY, T0),
                      (7, 10, 5, "income", D("3.00"), None, DAY, T0),     # category of the other type
                      (8, 10, 5, "expense", D("0.00"), None, DAY, T0)])   # amount not above 0


@pytest.mark.parametrize("lo,hi,n,want", [
    (1, 1000, 8, {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8"}),
    (5, 7, 64, {"partitionColumn": "id", "lowerBound": "5", "upperBound": "7", "numPartitions": "3"}),
    (None, None, 8, {}),
])
def test_jdbc_range_options(lo, hi, n, want):
    assert range_options(lo, hi, n) == want


def test_json_timestamps_truncate_to_milliseconds(spark):
    from pyspark.sql import functions as F

    from tally.operators.export import json_timestamp
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 5, 6, 7, 999999),)], "t timestamp_ntz")
    assert df.select(json_timestamp(F.col("t"))).first()[0] == '"2026-03-04T05:06:07.999Z"'
