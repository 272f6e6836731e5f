"""Batch changes: every request is decided once, balances move by exactly
the changed rows' effects, and the ordered replay sees earlier changes."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tally import schema as S
from tally.ledger import read_ledger, read_requests
from tally.operators import balances as B
from tally.operators import changes as C
from tally.operators.replay import apply_request_log
from tests.conftest import small_ledger

NOW = dt.datetime(2026, 12, 31, 23, 0)
T0 = dt.datetime(2026, 1, 1, 9, 0)


def _drift(ledger):
    return {r.id: r.drift for r in B.balance_drift(ledger).collect()}


def _route_seqs(requests, method, pattern):
    return {r.seq for r in requests.where((F.col("method") == method) & F.col("path").rlike(pattern))
            .select("seq").distinct().collect()}


@pytest.mark.parametrize("op,method,pattern", [
    (lambda l, r: C.post_transactions(l, r, NOW), "POST", r"^/transactions$"),
    (C.amend_transactions, "PATCH", r"^/transactions/[^/]+$"),
    (C.delete_transactions, "DELETE", r"^/transactions/[^/]+$"),
])
def test_changes_decide_every_request_and_keep_drift(spark, odd, op, method, pattern):
    ledger = read_ledger(spark, odd)
    requests = read_requests(spark, odd)
    result = op(ledger, requests)
    status = result.status.collect()
    seqs = [r.seq for r in status]
    # one status per distinct request of the route, and nothing else
    assert len(seqs) == len(set(seqs))
    assert set(seqs) == _route_seqs(requests, method, pattern)
    rejected = {r.seq for r in result.rejected.collect()}
    assert rejected == {r.seq for r in status if r.status != "applied"}
    # stored balances move by exactly the changed rows' effects: drift is kept
    assert _drift(result.ledger) == _drift(ledger)


def _req(seq, actor, method, path, body=None):
    return (seq, dt.datetime(2026, 10, 1, 12, 0, seq), actor, method, path,
            None if body is None else json.dumps(body))


@pytest.fixture
def tiny(spark):
    # Made-up ledger: user 1 owns account 10, admin 2 owns account 11.
    return small_ledger(
        spark,
        users=[(1, "Ann", "ann@example.com", "x", "user", T0), (2, "Bo", "bo@example.com", "x", "admin", T0)],
        accounts=[(10, 1, "Daily", "bank", D("100.00"), T0), (11, 2, "Cash", "cash", D("0.00"), T0)],
        categories=[(5, "Food", "expense"), (6, "Salary", "income")],
        transactions=[(1, 10, 5, "expense", D("30.00"), "lunch", dt.date(2026, 1, 2), T0)])


def test_replay_sees_earlier_changes(spark, tiny):
    log = spark.createDataFrame([
        _req(1, 1, "POST", "/transactions", {"account_id": 10, "category_id": 6, "type": "income",
                                             "amount": 50, "transaction_date": "2026-01-02"}),
        _req(2, 1, "PATCH", "/transactions/2", {"amount": 60}),
        _req(3, 1, "PATCH", "/transactions/1", {"account_id": 11}),
        _req(4, 2, "DELETE", "/transactions/1"),
        _req(5, 1, "PATCH", "/transactions/1", {"amount": 5}),
        _req(5, 1, "PATCH", "/transactions/1", {"amount": 5}),
        _req(6, 1, "POST", "/transactions", {"account_id": 10, "category_id": 5, "type": "income",
                                             "amount": 1, "transaction_date": "2026-01-02"}),
        _req(7, 1, "POST", "/transactions", {"account_id": 10, "type": "expense", "amount": 12345678901,
                                             "category_id": 5, "transaction_date": "2026-01-02"}),
    ], S.REQUESTS)
    result = apply_request_log(tiny, log, NOW)
    status = {r.seq: (r.status, r.id) for r in result.status.collect()}
    assert status == {1: ("applied", 2), 2: ("applied", 2), 3: ("forbidden", None), 4: ("applied", 1),
                      5: ("not_found", None), 6: ("invalid", None), 7: ("invalid", None)}
    balances = {r.id: r.balance for r in result.ledger.accounts.collect()}
    assert balances == {10: D("190.00"), 11: D("0.00")}
    rows = {r.id: r.amount for r in result.ledger.transactions.collect()}
    assert rows == {2: D("60.00")}


def test_patch_merge_rules(spark, tiny):
    log = spark.createDataFrame([
        # null clears the description and leaves the type
        _req(1, 1, "PATCH", "/transactions/1", {"description": None, "type": None}),
        # a later change of the same id in one batch is a conflict
        _req(2, 1, "PATCH", "/transactions/1", {"amount": 1}),
    ], S.REQUESTS)
    result = C.amend_transactions(tiny, log)
    status = {r.seq: r.status for r in result.status.collect()}
    assert status == {1: "applied", 2: "conflict"}
    row = result.ledger.transactions.where("id = 1").first()
    assert (row.description, row.type, row.amount) == (None, "expense", D("30.00"))


def test_type_flip_moves_balance_by_after_minus_before(spark, tiny):
    log = spark.createDataFrame([
        _req(1, 1, "PATCH", "/transactions/1", {"type": "income", "category_id": 6, "amount": 10}),
    ], S.REQUESTS)
    result = C.amend_transactions(tiny, log)
    assert result.status.first().status == "applied"
    # 100 - (-30) + 10
    assert result.ledger.accounts.where("id = 10").first().balance == D("140.00")


def test_insert_then_delete_restores_balances(spark, tiny):
    post = spark.createDataFrame([
        _req(1, 1, "POST", "/transactions", {"account_id": 10, "category_id": 5, "type": "expense",
                                             "amount": "7.5", "transaction_date": "2026-02-01"}),
        _req(2, 1, "POST", "/transactions", {"account_id": "10", "category_id": 5, "type": "expense",
                                             "amount": 7.5, "transaction_date": "2026-02-01"}),
    ], S.REQUESTS)
    added = C.post_transactions(tiny, post, NOW)
    status = {r.seq: r.status for r in added.status.collect()}
    # a quoted amount is invalid; a quoted account id is accepted
    assert status == {1: "invalid", 2: "applied"}
    assert added.ledger.accounts.where("id = 10").first().balance == D("92.50")
    delete = spark.createDataFrame([_req(3, 1, "DELETE", "/transactions/2")], S.REQUESTS)
    removed = C.delete_transactions(added.ledger, delete)
    assert removed.status.first().reversed == D("7.50")
    assert removed.ledger.accounts.where("id = 10").first().balance == D("100.00")
