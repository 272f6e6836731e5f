"""Streams equal their batch forms for any split into micro-batches, also
after a stop and a restart from the checkpoint."""

import datetime as dt
import glob
import itertools
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions.money import SUM_TYPE, BalanceRule
from tally.operators.attempts import flag_excess_attempts
from tally.streaming.attempts import make_step, read_flags, start_stream_excess_attempts
from tally.streaming.balances import read_balances, start_stream_balances


def _split(spark, src, table, dest, parts, order):
    """Write `table` under `src` as `parts` Parquet files into a staging folder."""
    stage = os.path.join(dest, "stage")
    spark.read.parquet(f"{src}/{table}.parquet").repartitionByRange(parts, order) \
        .write.parquet(stage)
    return sorted(glob.glob(os.path.join(stage, "*.parquet")))


_ARRIVALS = itertools.count()


def _feed(files, folder):
    """Copy `files` into the watched folder. The file source takes files in
    modification-time order, so each copy gets a later time than the one
    before, also across calls."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        dest = shutil.copy(f, folder)
        stamp = 1_700_000_000 + 10 * next(_ARRIVALS)
        os.utime(dest, (stamp, stamp))


def test_stream_balances_survives_a_restart(spark, sf0001, tmp_path):
    files = _split(spark, sf0001, "ledger_transactions", str(tmp_path), 4, "id")
    live = tmp_path / "live"
    table = str(live / "ledger_transactions.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(files[:2], table)
    start_stream_balances(spark, str(live), out, ck, files_per_batch=1).awaitTermination()
    _feed(files[2:], table)
    start_stream_balances(spark, str(live), out, ck, files_per_batch=1).awaitTermination()
    got = {r.account_id: (r.balance, r.transaction_count) for r in read_balances(spark, out).collect()}

    rule = BalanceRule(on_unknown="zero")
    want = {r.account_id: (r.b, r.n) for r in
            spark.read.parquet(f"{sf0001}/ledger_transactions.parquet").distinct()
            .groupBy("account_id").agg(F.sum(rule.delta()).cast(SUM_TYPE).alias("b"),
                                       F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


@pytest.mark.parametrize("stretch", [3600, 60, 25])
def test_stream_login_audit_equals_batch(spark, sf0001, tmp_path, stretch):
    files = _split(spark, sf0001, "login_attempts", str(tmp_path), 3, "attempt_id")
    live = tmp_path / "live"
    table = str(live / "login_attempts.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    start = lambda: start_stream_excess_attempts(spark, str(live), out, ck, files_per_batch=1, stretch=stretch)
    _feed(files[:1], table)
    start().awaitTermination()
    _feed(files[1:], table)
    start().awaitTermination()
    got = {tuple(r) for r in read_flags(spark, out).collect()}
    batch = flag_excess_attempts(spark.read.schema(S.LOGIN_ATTEMPTS).parquet(f"{sf0001}/login_attempts.parquet"))
    want = {tuple(r) for r in batch.collect()}
    assert got == want and want


def test_a_busy_address_is_many_groups(spark):
    """Made-up attempts: one address tries every ten seconds for five hours."""
    t0 = dt.datetime(2026, 1, 1, 9, 30)
    rows = [(i, "192.0.2.1", t0 + dt.timedelta(seconds=10 * i)) for i in range(1800)]
    largest = []

    class Once:
        exists = hasTimedOut = False
        update = staticmethod(lambda held: largest.append(len(held[0])))
        setTimeoutTimestamp = staticmethod(lambda ms: None)
        getCurrentWatermarkMs = staticmethod(lambda: 0)

    us = np.array([int(r[2].replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for r in rows])
    table = pd.DataFrame({"attempt_id": [r[0] for r in rows], "us": us, "own_part": us // 3_600_000_000})
    step, flags = make_step(5, 60, 3600), []
    for part in range(table.own_part.min(), table.own_part.max() + 2):
        mine = table[(table.own_part <= part) & ((table.us + 59_999_999) // 3_600_000_000 >= part)]
        if len(mine):
            flags += [f for out in step(("192.0.2.1", part), iter([mine]), Once) for f in out.attempt_id]
    assert sorted(flags) == list(range(5, 1800)) and len(largest) == 6 and max(largest) <= 366


def test_quiet_addresses_are_counted_together_but_apart():
    """Made-up attempts: two addresses in one group, four and seven tries in a minute."""
    class Once:
        exists = hasTimedOut = False
        update = staticmethod(lambda held: None)
        setTimeoutTimestamp = staticmethod(lambda ms: None)
        getCurrentWatermarkMs = staticmethod(lambda: 0)

    ips = ["192.0.2.1", "192.0.2.2"] * 4 + ["192.0.2.2"] * 3
    table = pd.DataFrame({"attempt_id": range(11), "client_ip": ips, "us": np.arange(11) * 1_000_000, "own_part": 0})
    found = pd.concat(make_step(5, 60, 3600)((3, 0), iter([table]), Once))
    assert found[["attempt_id", "client_ip", "attempts_in_window"]].values.tolist() == [
        [9, "192.0.2.2", 6], [10, "192.0.2.2", 7]]


def test_ingest_never_reuses_a_deleted_id(spark, tmp_path):
    import datetime as dt
    import json
    from decimal import Decimal

    from tally.streaming.ingest import base_snapshot, current_ledger, read_statuses, start_stream_ingest
    from tests.conftest import frame, small_ledger

    # Made-up ledger and requests: create a row, delete it, create another.
    t0 = dt.datetime(2026, 1, 1)
    ledger = small_ledger(
        spark, users=[(1, "Ann", "ann@example.com", "x", "user", t0)],
        accounts=[(10, 1, "Daily", "bank", Decimal("0.00"), t0)], categories=[(6, "Salary", "income")],
        transactions=[(1, 10, 6, "income", Decimal("5.00"), None, dt.date(2026, 1, 2), t0)])
    root = tmp_path / "ledger"
    for name, table in (("users", ledger.users), ("accounts", ledger.accounts), ("categories", ledger.categories),
                        ("ledger_transactions", ledger.transactions)):
        table.write.parquet(f"{root}/{name}.parquet")
    body = json.dumps({"account_id": 10, "category_id": 6, "type": "income", "amount": 1,
                       "transaction_date": "2026-01-02"})
    log = [(i, dt.datetime(2026, 10, 1, 12, 0, i), 1, *request) for i, request in enumerate(
        [("POST", "/transactions", body), ("DELETE", "/transactions/2", None), ("POST", "/transactions", body)], 1)]
    for case, batches in (("one", [log]), ("two", [log[:2], log[2:]]), ("folded", [log[:1], log[1:2], log[2:]])):
        live, out = tmp_path / case / "live", str(tmp_path / case / "out")
        for i, rows in enumerate(batches):
            stage = str(tmp_path / case / f"stage{i}")
            frame(spark, S.REQUESTS, rows).coalesce(1).write.parquet(stage)
            _feed(glob.glob(f"{stage}/*.parquet"), str(live / "api_requests.parquet"))
        start_stream_ingest(spark, str(root), str(live), out, str(tmp_path / case / "ck"), files_per_batch=1,
                            fold_every=1 if case == "folded" else 50).awaitTermination()
        assert {r.seq: (r.status, r.id) for r in read_statuses(spark, out).collect()} == {
            1: ("applied", 2), 2: ("applied", 2), 3: ("applied", 3)}, case
        # Folded or not, the ledger is the same.
        base, after = base_snapshot(spark, str(root), out)
        assert (after >= 0) == (case == "folded")
        ledger = current_ledger(spark, base.ledger, out, after)
        assert {r.id for r in ledger.transactions.collect()} == {1, 3}
        assert ledger.accounts.first().balance == Decimal("1.00")


def test_stream_ingest_equals_one_replay(spark, sf0001, tmp_path):
    import datetime as dt

    from tally.ledger import read_ledger, read_requests
    from tally.operators.replay import apply_request_log
    from tally.streaming.ingest import read_statuses, start_stream_ingest

    files = _split(spark, sf0001, "api_requests", str(tmp_path), 3, "seq")
    live = tmp_path / "live"
    table = str(live / "api_requests.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(files[:1], table)
    start_stream_ingest(spark, sf0001, str(live), out, ck, files_per_batch=1).awaitTermination()
    _feed(files[1:], table)
    start_stream_ingest(spark, sf0001, str(live), out, ck, files_per_batch=1).awaitTermination()
    got = {(r.seq, r.status, r.id) for r in read_statuses(spark, out).collect()}

    whole = apply_request_log(read_ledger(spark, sf0001), read_requests(spark, sf0001),
                              dt.datetime(2026, 12, 31))
    want = {(r.seq, r.status, r.id) for r in whole.status.collect()}
    assert got == want
