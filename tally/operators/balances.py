"""Balances from history: movements, per-account sums, drift and repair.

The stored `accounts.balance` is a cache of the signed sum of an account's
movements. These operators recompute it, compare it and move it by deltas.
Per-account sums aggregate the transactions first (partial aggregation runs
map-side, so a hot account costs one partial row per task) and only then join
the much smaller result to the accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.money import DIFF_TYPE, SUM_TYPE, BalanceRule
from tally.ledger import Ledger
from tally.schema import MONEY


def signed_movements(ledger: Ledger) -> DataFrame:
    """Every transaction with `delta`, its signed effect under the ledger's rule."""
    return ledger.transactions.withColumn(
        "delta", ledger.rule.delta("type", "amount").cast(MONEY))


def history_totals(transactions: DataFrame, rule: BalanceRule) -> DataFrame:
    """account_id, total (sum of deltas), n (row count) for accounts with rows."""
    return (transactions
            .select("account_id", rule.delta("type", "amount").alias("delta"))
            .groupBy("account_id")
            .agg(F.sum("delta").alias("total"), F.count(F.lit(1)).alias("n")))


def _with_history(ledger: Ledger, rule: BalanceRule) -> DataFrame:
    totals = history_totals(ledger.transactions, rule)
    return (ledger.accounts.join(totals, ledger.accounts.id == totals.account_id, "left")
            .drop(totals.account_id)
            .withColumn("computed_balance",
                        rule.round_sum(F.coalesce(F.col("total"), F.lit(0))).cast(SUM_TYPE))
            .withColumn("transaction_count", F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType())))


def account_balances(ledger: Ledger) -> DataFrame:
    """Balance of every account from its history, 0 without rows, with its row
    count. Rows on unknown accounts are ignored."""
    return (_with_history(ledger, ledger.rule)
            .select(F.col("id").alias("account_id"), "computed_balance", "transaction_count"))


def month_end_balances(ledger: Ledger) -> DataFrame:
    """Opening balance, income, expense and closing balance of every account for
    each month ('yyyy-MM') from its first movement to the ledger's last month,
    months without movements included. Starts from zero, so the last closing
    balance is the signed sum of the history; types other than income and
    expense move nothing.

    Movements are summed per (account, month) first. The window then sees an
    account's active months only, and each is repeated up to the next one."""
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
    active = (ledger.transactions.groupBy("account_id", F.trunc("transaction_date", "month").alias("first"))
              .agg(amount("income").alias("income"), amount("expense").alias("expense")))
    last = ledger.transactions.select(F.trunc(F.max("transaction_date"), "month")).scalar()
    by_month = Window.partitionBy("account_id").orderBy("first")
    closing = F.sum(F.col("income") - F.col("expense")).over(by_month).cast(SUM_TYPE)
    spans = (active.withColumn("closing_balance", closing)
             .withColumn("until", F.coalesce(F.add_months(F.lead("first").over(by_month), -1), last)))
    months = spans.select("*", F.posexplode(F.sequence("first", "until", F.expr("interval 1 month"))).alias("quiet", "day"))
    moved = lambda name: F.when(F.col("quiet") == 0, F.col(name)).otherwise(F.lit(0)).cast(SUM_TYPE)
    return (months.join(ledger.accounts.select(F.col("id").alias("_aid")), F.col("account_id") == F.col("_aid"))
            .select("account_id", F.date_format("day", "yyyy-MM").alias("month"),
                    (F.col("closing_balance") - moved("income") + moved("expense")).cast(SUM_TYPE).alias("opening_balance"),
                    moved("income").alias("total_income"), moved("expense").alias("total_expense"), "closing_balance"))


def reconcile_balances(ledger: Ledger) -> DataFrame:
    """Stored against computed balance for every account, ordered by id."""
    return (_with_history(ledger, ledger.rule)
            .select("id", "name", F.col("balance").alias("stored_balance"), "computed_balance",
                    (F.col("balance") - F.col("computed_balance")).cast(DIFF_TYPE).alias("difference"))
            .orderBy("id"))


def balance_drift(ledger: Ledger) -> DataFrame:
    """Accounts whose stored balance differs from their history (unknown types
    count as no movement), with `drift` = stored - computed, ordered by id."""
    return (_with_history(ledger, ledger.rule.lenient())
            .where(F.col("balance") != F.col("computed_balance"))
            .select("id", "name", F.col("balance").alias("stored_balance"), "computed_balance",
                    (F.col("balance") - F.col("computed_balance")).cast(DIFF_TYPE).alias("drift"))
            .orderBy("id"))


def recalculate_balances(ledger: Ledger, account_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Overwrite stored balances from history.

    Returns (report, accounts). The report has account_id, previous_balance,
    recalculated_balance, drift_corrected (= recalculated - previous, the
    opposite sign to `balance_drift`) and transaction_count for each account
    named in `account_ids` (column `account_id`; all accounts when None). The
    accounts table has those balances replaced; a balance that does not fit
    DECIMAL(12,2) fails the job.
    """
    hist = _with_history(ledger, ledger.rule)
    if account_ids is not None:
        keys = account_ids.select(F.col("account_id").alias("_k")).distinct()
        chosen = hist.join(keys, hist.id == keys._k, "left_semi")
    else:
        chosen = hist
    report = chosen.select(
        F.col("id").alias("account_id"),
        F.col("balance").alias("previous_balance"),
        F.col("computed_balance").cast(MONEY).alias("recalculated_balance"),
        (F.col("computed_balance") - F.col("balance")).cast(DIFF_TYPE).alias("drift_corrected"),
        "transaction_count")
    if account_ids is None:
        accounts = hist.select("id", "user_id", "name", "type",
                               F.col("computed_balance").cast(MONEY).alias("balance"), "created_at")
    else:
        new = report.select(F.col("account_id").alias("_id"), F.col("recalculated_balance").alias("_b"))
        accounts = (ledger.accounts.join(new, ledger.accounts.id == new._id, "left")
                    .select("id", "user_id", "name", "type",
                            F.coalesce("_b", "balance").alias("balance"), "created_at"))
    return report, accounts


def change_deltas(changes: DataFrame, rule: BalanceRule) -> DataFrame:
    """Net balance change per account implied by before and after images.

    `changes` has before_account_id, before_type, before_amount and
    after_account_id, after_type, after_amount; a missing image is all null
    (an insert has no before, a delete no after). Each change reverses the
    before effect on the before account and applies the after effect on the
    after account, so an account move touches both. Accounts netting to zero
    are left out. Unknown types count as no movement.
    """
    lenient = rule.lenient()
    legs = F.explode(F.array(
        F.struct(F.col("before_account_id").alias("account_id"),
                 (-lenient.delta("before_type", "before_amount")).alias("d")),
        F.struct(F.col("after_account_id").alias("account_id"),
                 lenient.delta("after_type", "after_amount").alias("d")),
    )).alias("leg")
    return (changes.select(legs)
            .select("leg.account_id", "leg.d")
            .where(F.col("account_id").isNotNull() & F.col("d").isNotNull())
            .groupBy("account_id")
            .agg(F.sum("d").cast(SUM_TYPE).alias("delta"))
            .where(F.col("delta") != 0))


def apply_balance_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-account deltas (account_id, delta) to the stored balances.

    History is not read, so existing drift is kept. Several delta rows for one
    account add up; deltas for unknown accounts are ignored. A balance outside
    DECIMAL(12,2) fails the job (ANSI cast).
    """
    net = deltas.groupBy(F.col("account_id").alias("_id")).agg(F.sum("delta").alias("_d"))
    return (accounts.join(net, accounts.id == net._id, "left")
            .select("id", "user_id", "name", "type",
                    F.when(F.col("_d").isNull(), F.col("balance"))
                    .otherwise((F.col("balance") + F.col("_d")).cast(MONEY)).alias("balance"),
                    "created_at"))
