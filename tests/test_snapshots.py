"""Published ledgers: what a job wrote reads back as the ledger it worked out,
unchanged tables and months stay where they are, and ids are never given twice."""

import datetime as dt
import json
import os
from decimal import Decimal as D

from tally import schema as S
from tally.ledger import read_requests
from tally.operators import changes as C
from tally.plans.changes import change_ledger, nightly_changes, run_change_jobs_job
from tally.plans.snapshots import Snapshot, raw_snapshot, read_snapshot
from tests.conftest import rows_of, same_rows, small_ledger

NOW = dt.datetime(2026, 12, 31, 23, 0)
T0 = dt.datetime(2026, 1, 1, 9, 0)


def _log(spark, *requests):
    return spark.createDataFrame(
        [(seq, T0, actor, method, path, None if body is None else json.dumps(body))
         for seq, actor, method, path, body in requests], S.REQUESTS)


def _ledger(spark):
    # Made-up ledger: admin 1 and user 2 with an account each, rows in three months.
    return small_ledger(
        spark,
        users=[(1, "Ann", "ann@example.com", "x", "admin", T0), (2, "Bo", "bo@example.com", "x", "user", T0)],
        accounts=[(10, 1, "Daily", "bank", D("5.00"), T0), (11, 2, "Daily", "bank", D("0.00"), T0)],
        categories=[(5, "Food", "expense")],
        transactions=[(1, 10, 5, "expense", D("1.00"), None, dt.date(2026, 1, 2), T0),
                      (2, 11, 5, "expense", D("2.00"), None, dt.date(2026, 2, 2), T0),
                      (3, 10, 5, "expense", D("3.00"), None, dt.date(2026, 3, 31), T0)])


def _post(spark, seq):
    return _log(spark, (seq, 1, "POST", "/transactions", {"account_id": 10, "category_id": 5, "type": "expense",
                                                          "amount": 4, "transaction_date": "2026-03-01"}))


def test_only_touched_months_are_written_and_ids_go_on(spark, tmp_path):
    posted = lambda ledger, requests: C.post_transactions(ledger, requests, NOW)
    first = read_snapshot(spark, change_ledger(spark, Snapshot(_ledger(spark)), _post(spark, 1), posted, "post",
                                               str(tmp_path / "a")))
    gone = read_snapshot(spark, change_ledger(
        spark, first, _log(spark, (2, 1, "DELETE", "/transactions/4", None)), C.delete_transactions, "delete",
        str(tmp_path / "b")))
    again = read_snapshot(spark, change_ledger(spark, gone, _post(spark, 3), posted, "post", str(tmp_path / "c")))
    assert sorted(r.id for r in again.ledger.transactions.collect()) == [1, 2, 3, 5]
    assert again.ledger.last_ids["ledger_transactions"] == 5
    folders = {key: path.split("/")[-3 if key[1] else -2] for key, path in again.files.items()}
    assert folders == {("users", ""): "a", ("categories", ""): "a", ("accounts", ""): "c",
                       ("ledger_transactions", "2026-01"): "a", ("ledger_transactions", "2026-02"): "a",
                       ("ledger_transactions", "2026-03"): "c"}


def test_published_ledger_equals_the_one_worked_out(spark, odd, tmp_path):
    before, requests = raw_snapshot(spark, odd), read_requests(spark, odd)
    for job, operator in nightly_changes(NOW).items():
        if job in ("delete_accounts", "amend_transactions", "patch_categories"):
            after = read_snapshot(spark, change_ledger(spark, before, requests, operator, job, str(tmp_path / job)))
            want = operator(before.ledger, requests).ledger
            for name, table in want.tables().items():
                assert same_rows(rows_of(after.ledger.tables()[name]), rows_of(table)) == (True, ""), (job, name)
