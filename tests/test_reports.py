"""Reports against brute-force answers on small made-up inputs, and the typed
scan's refusal of a mistyped column."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from tally import schema as S
from tally.ledger import read_ledger
from tally.operators import balances as B
from tally.operators import reports as R
from tally.operators.attempts import flag_excess_attempts
from tests.conftest import small_ledger

T0 = dt.datetime(2026, 1, 1, 9, 0)


def test_running_balance_matches_a_sequential_sum(spark):
    rnd = random.Random(7)
    rows, i = [], 0
    for acc in (1, 2):
        for _ in range(60):
            i += 1
            typ = rnd.choice(["income", "expense", "transfer"])
            day = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 9))  # many rows share a day
            rows.append((rnd.randint(1, 10_000) * 10 + acc, acc, None, typ,
                         D(rnd.randint(1, 99_999)) / 100, None, day, T0))
    ledger = small_ledger(spark, transactions=rows)
    got = [(r.account_id, r.id, r.running_balance) for r in R.running_balance(ledger).collect()]
    want, totals = [], {}
    for r in sorted(rows, key=lambda r: (r[1], r[6], r[0])):
        effect = {"income": r[4], "expense": -r[4], "transfer": D(0)}[r[3]]
        totals[r[1]] = totals.get(r[1], D(0)) + effect
        want.append((r[1], r[0], totals[r[1]]))
    assert got == want


def test_login_audit_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 10, 1, 12, 0, 0)
    events = []
    for n in range(300):
        ip = rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3"])
        # bursts with equal times, exact 60 s gaps and rows ingested out of order
        at = base + dt.timedelta(seconds=rnd.choice([0, 1, 30, 59, 60, 61, 120]) + rnd.randint(0, 400))
        events.append((n, at, ip, "someone@example.com", False))
    df = spark.createDataFrame(events, S.LOGIN_ATTEMPTS)
    got = {(r.attempt_id, r.attempts_in_window) for r in flag_excess_attempts(df).collect()}
    want = set()
    for a in events:
        n = sum(1 for b in events if b[2] == a[2] and a[1] - dt.timedelta(seconds=60) < b[1] <= a[1])
        if n > 5:
            want.add((a[0], n))
    assert got == want and want


def test_top_categories_share_ranks(spark):
    users = [(1, "Ann", "a@example.com", "h", "user", T0)]
    accounts = [(10, 1, "Daily", "bank", D("0"), T0)]
    categories = [(5, "Food", "expense"), (6, "Rent", "expense"), (7, "Fun", "expense"), (8, "Car", "expense"),
                  (9, "Food", "income")]
    day = dt.date(2026, 1, 1)
    tx = [(1, 10, 5, "expense", D("10"), None, day, T0), (2, 10, 6, "expense", D("10"), None, day, T0),
          (3, 10, 7, "expense", D("5"), None, day, T0), (4, 10, 8, "expense", D("1"), None, day, T0),
          (5, 10, 9, "expense", D("1"), None, day, T0)]
    ledger = small_ledger(spark, users, accounts, categories, tx)
    got = [(r.category_name, r.total_spent, r.spend_rank) for r in R.top_categories(ledger, 3).collect()]
    # Food merges its two ids (11); Rent 10; Fun 5 at rank 3
    assert got == [("Food", D("11.00"), 1), ("Rent", D("10.00"), 2), ("Fun", D("5.00"), 3)]


def test_typed_scan_refuses_a_mistyped_column(spark, sf0001, tmp_path):
    for name in S.LEDGER_TABLES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "accounts":
            df = df.withColumn("balance", df.balance.cast("double"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(S.SchemaMismatch, match=r"accounts\.balance"):
        read_ledger(spark, str(tmp_path))


def _shop(spark):
    """Two people called Ann with one account each (rows made up for the tests)."""
    users = [(1, "Ann", "a@example.com", "h", "user", T0), (2, "Ann", "b@example.com", "h", "user", T0)]
    accounts = [(10, 1, "Daily", "bank", D("0"), T0), (20, 2, "Purse", "cash", D("0"), T0)]
    categories = [(5, "Food", "expense"), (6, "Rent", "expense"), (7, "Pay", "income")]
    day = dt.date(2026, 1, 1)
    tx = [(1, 10, 5, "expense", D("10"), "x", day, T0), (2, 10, 6, "expense", D("20"), None, day, T0),
          (3, 20, 5, "expense", D("7"), None, day + dt.timedelta(1), T0), (4, 20, None, "transfer", D("1"), None, day, T0),
          (5, 20, 6, "expense", D("3"), None, day, T0)]
    return small_ledger(spark, users, accounts, categories, tx)


def test_top_categories_of_namesakes_come_in_rank_order(spark):
    got = [(r.user_name, r.spend_rank, r.total_spent) for r in R.top_categories(_shop(spark), 3).collect()]
    assert got == [("Ann", 1, D("20.00")), ("Ann", 1, D("7.00")), ("Ann", 2, D("10.00")), ("Ann", 2, D("3.00"))]


def test_category_usage_counts_every_category(spark):
    got = {tuple(r)[0]: [v for v in r if isinstance(v, (int, D))] for r in R.category_usage(_shop(spark)).collect()}
    assert {k: (v[-2], v[-1]) for k, v in got.items()} == {
        5: (2, D("17.00")), 6: (2, D("23.00")), 7: (0, D("0.00"))}


def test_labelled_and_recent_transactions(spark):
    ledger = _shop(spark)
    labelled = R.labelled_transactions(ledger)
    texts = [sorted(str(v) for v in r if v in ("Daily", "Purse", "bank", "cash", "Food", "Rent")) for r in labelled.collect()]
    assert sorted(texts) == sorted([["Daily", "Food", "bank"], ["Daily", "Rent", "bank"], ["Food", "Purse", "cash"],
                                    ["Purse", "cash"], ["Purse", "Rent", "cash"]])
    recent = R.recent_activity(ledger).collect()
    assert sorted(map(repr, recent)) == sorted(map(repr, labelled.select(*recent[0].__fields__).collect()))
    assert {"Food", "Purse"} < set(recent[0])  # the only one of the later day


def test_amounts_with_many_decimals_are_not_rounded(spark):
    from pyspark.sql import functions as F

    from tally.functions.body import Body
    texts = ['{"amount": 10.00000000001}', '{"amount": 10.50}', '{"amount": 5.00000000001}']
    df = spark.createDataFrame([(t,) for t in texts], "body string").select(F.try_parse_json("body").alias("obj"))
    body = Body(F.col("obj"), F.array(F.lit("amount")))
    got = df.select(body.money("amount").alias("m"), body.positive_id("amount").alias("i")).collect()
    assert [(r.m, r.i) for r in got] == [(None, None), (D("10.50"), None), (None, None)]


def test_month_end_balances_fill_quiet_months(spark):
    day = lambda m, d=15: dt.date(2026, m, d)
    accounts = [(i, 1, f"a{i}", "cash", D("7.00"), T0) for i in (1, 2, 3)]
    rows = [(1, 1, None, "income", D("10.00"), None, day(1), T0), (2, 1, None, "expense", D("4.00"), None, day(4), T0),
            (3, 2, None, "transfer", D("9.00"), None, day(4), T0), (4, 99, None, "income", D("1.00"), None, day(5), T0)]
    got = B.month_end_balances(small_ledger(spark, accounts=accounts, transactions=rows)).collect()
    assert sorted((r[0], r[1], *map(int, r[2:])) for r in got) == [
        (1, "2026-01", 0, 10, 0, 10), (1, "2026-02", 10, 0, 0, 10), (1, "2026-03", 10, 0, 0, 10),
        (1, "2026-04", 10, 0, 4, 6), (1, "2026-05", 6, 0, 0, 6), (2, "2026-04", 0, 0, 0, 0), (2, "2026-05", 0, 0, 0, 0)]


def test_restated_months_count_from_the_first_of_the_next(spark):
    end = dt.datetime(2026, 2, 1)
    row = lambda i, typ, amount, at: (i, 1, None, typ, D(amount), None, dt.date(2026, 1, 31), at)
    rows = [row(1, "income", "10.00", end - dt.timedelta(microseconds=1)), row(2, "income", "5.00", end),
            row(3, "expense", "5.00", end), row(4, "transfer", "8.00", end)]
    ledger = small_ledger(spark, users=[(1, "Ann", "a@x", "h", "user", T0)],
                          accounts=[(1, 1, "a", "cash", D("0.00"), T0)], transactions=rows)
    assert [(r[0], r[1], *map(int, r[2:])) for r in R.restated_months(ledger).collect()] == [(1, "2026-01", 2, 10, 0, 15, 5)]
