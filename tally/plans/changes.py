"""Batch change jobs: judge a route's requests in the log, publish the ledger as
it then stands with statuses and rejects together, and return the per-request
status table read back from what was written."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.ledger import Ledger, read_requests
from tally.operators import changes as C
from tally.operators import entities as E
from tally.operators import people
from tally.operators.ids import last_issued
from tally.operators.load import with_counts
from tally.plans.common import open_ledger
from tally.plans.publish import publish
from tally.plans.snapshots import Snapshot, raw_snapshot, read_snapshot, write_snapshot
from tally.session import configure, lineage_scope, run_dir

Operator = Callable[[Ledger, DataFrame], C.ChangeResult]


def batch_time() -> dt.datetime:
    """One timestamp per batch (UTC wall time), passed in so retries agree."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def change_ledger(spark: SparkSession, before: Snapshot, requests: DataFrame, operator: Operator, job: str,
                  out: str) -> str:
    """Apply one change operator to a snapshot and publish the next one in `out`:
    changed tables and months, rows added or removed, statuses and rejects."""
    with lineage_scope(spark):
        result = operator(before.ledger, requests)
        return write_snapshot(spark, out, before, result.ledger, result.touched,
                              last_issued(before.ledger, result.issued),
                              {**result.writes, "status": result.status, "rejected": result.rejected}, job)


def _run(spark, root, operator, job, *args, out=None):
    configure(spark)
    folder = change_ledger(spark, raw_snapshot(spark, root), read_requests(spark, root),
                           lambda ledger, requests: operator(ledger, requests, *args), job, out or run_dir(spark, job))
    return spark.read.parquet(f"{folder}/status.parquet")


def post_transactions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, C.post_transactions, "post_transactions", batch_time(), out=out)


def amend_transactions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, C.amend_transactions, "amend_transactions", out=out)


def delete_transactions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, C.delete_transactions, "delete_transactions", out=out)


def create_users_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.create_users, "create_users", batch_time(), out=out)


def create_accounts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.create_accounts, "create_accounts", batch_time(), out=out)


def create_categories_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.create_categories, "create_categories", out=out)


def patch_users_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.patch_users, "patch_users", out=out)


def patch_accounts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.patch_accounts, "patch_accounts", out=out)


def patch_categories_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.patch_categories, "patch_categories", out=out)


def delete_users_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.delete_users, "delete_users", out=out)


def delete_accounts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.delete_accounts, "delete_accounts", out=out)


def delete_categories_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.delete_categories, "delete_categories", out=out)


def recalculate_requested_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, root, E.recalculate_requested, "recalculate_requested", out=out)


def apply_request_log_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every transaction request of the log in seq order and publish
    the changed rows, moved balances, statuses and rejects together."""
    from tally.operators.replay import apply_request_log
    return _run(spark, root, apply_request_log, "apply_request_log", batch_time(), out=out)


def replay_entity_requests_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every user, account and category request of the log in seq
    order (each seeing the requests before it, cascades included) and publish
    the final tables, statuses and rejects together."""
    from tally.operators.ledger_replay import replay_entity_requests
    return _run(spark, root, replay_entity_requests, "replay_entity_requests", batch_time(), out=out)


def nightly_changes(now: dt.datetime) -> dict[str, Operator]:
    """The night's change jobs in the order they run."""
    return {
        "create_users": lambda ledger, requests: E.create_users(ledger, requests, now),
        "patch_users": E.patch_users,
        "delete_users": E.delete_users,
        "create_accounts": lambda ledger, requests: E.create_accounts(ledger, requests, now),
        "patch_accounts": E.patch_accounts,
        "delete_accounts": E.delete_accounts,
        "create_categories": E.create_categories,
        "patch_categories": E.patch_categories,
        "delete_categories": E.delete_categories,
        "post_transactions": lambda ledger, requests: C.post_transactions(ledger, requests, now),
        "amend_transactions": C.amend_transactions,
        "delete_transactions": C.delete_transactions,
    }


def run_change_jobs_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the night's change jobs one after another, each on the ledger that the
    one before it published below `out`; return every account as it then stands,
    with its stored balance and number of transactions."""
    configure(spark)
    out = out or run_dir(spark, "run_change_jobs")
    snapshot, requests = raw_snapshot(spark, root), read_requests(spark, root)
    for number, (job, operator) in enumerate(nightly_changes(batch_time()).items(), start=1):
        snapshot = read_snapshot(spark, change_ledger(spark, snapshot, requests, operator, job,
                                                      f"{out}/{number:02d}_{job}"))
    accounts = with_counts(snapshot.ledger.accounts, snapshot.ledger.transactions)
    return accounts.select("id", "user_id", "name", "type", "balance", "transaction_count")


def merge_users_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge people who registered more than once; write the remaining users, all
    accounts and who was merged into whom together, and return the accounts."""
    out = out or run_dir(spark, "merge_users")
    merge = people.merge_users(open_ledger(spark, root))
    publish(spark, {"users": merge.users, "accounts": merge.accounts, "merged": merge.merged}, out, note="merge_users")
    return spark.read.parquet(f"{out}/accounts.parquet")
