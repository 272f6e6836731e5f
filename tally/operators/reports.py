"""The eleven analytical reports over one ledger snapshot.

Each report is a lazy DataFrame in its documented output order. Where a report
joins facts to dimensions and then aggregates, the facts are aggregated first
on the join key (map-side partial aggregation), so the join and the final
aggregate see one row per key instead of one per movement.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.joins import broadcast_if_small
from tally.functions.money import DIFF_TYPE, SUM_TYPE, rounded_ratio
from tally.ledger import Ledger
from tally.schema import MONEY

TRANSFER_LABEL = "(uncategorised transfer)"


def large_expenses(ledger: Ledger, over: Decimal = Decimal("100000.00"),
                   start: dt.date = dt.date(2026, 7, 1), end: dt.date = dt.date(2026, 8, 1)) -> DataFrame:
    """Expenses strictly above `over`, dated in [start, end); newest first, then
    largest first. The predicates reach the Parquet scan."""
    t = ledger.transactions
    return (t.where((F.col("type") == "expense") & (F.col("amount") > F.lit(over).cast(MONEY))
                    & (F.col("transaction_date") >= F.lit(start))
                    & (F.col("transaction_date") < F.lit(end)))
            .select("id", "account_id", "category_id", "amount", "description", "transaction_date")
            .orderBy(F.desc("transaction_date"), F.desc("amount"), F.desc("id")))


def labelled_transactions(ledger: Ledger, transfer_label: str = TRANSFER_LABEL) -> DataFrame:
    """Transactions on existing accounts with account name and type and the
    category name, or `transfer_label` when no category matches."""
    a = ledger.accounts.select(F.col("id").alias("_aid"), F.col("name").alias("account_name"),
                               F.col("type").alias("account_type"))
    c = broadcast_if_small(base=ledger.categories, df=ledger.categories.select(F.col("id").alias("_cid"),
                                                    F.col("name").alias("_cname")))
    t = ledger.transactions
    return (t.join(a, t.account_id == a._aid, "inner")
            .join(c, t.category_id == c._cid, "left")
            .select(F.col("id").alias("transaction_id"), "transaction_date", "account_name",
                    "account_type",
                    F.coalesce(F.col("_cname"), F.lit(transfer_label)).alias("category_name"),
                    F.col("type").alias("transaction_type"), "amount", "description"))


def recent_activity(ledger: Ledger, n: int = 25) -> DataFrame:
    """The `n` newest labelled transactions (date, then id, descending).

    The winners are found on ids and dates alone, so no description is
    shuffled for the join to accounts; whole rows are read for those `n` only."""
    t, a = ledger.transactions, ledger.accounts
    newest = (t.select("id", "account_id", "transaction_date")
              .join(a.select(F.col("id").alias("_aid")), F.col("account_id") == F.col("_aid"), "left_semi")
              .orderBy(F.desc("transaction_date"), F.desc("id")).limit(n).select(F.col("id").alias("_new")).distinct())
    rows = t.join(F.broadcast(newest), t.id == newest._new, "left_semi")
    return (labelled_transactions(ledger.replace(transactions=rows))
            .orderBy(F.desc("transaction_date"), F.desc("transaction_id")).limit(n))


def user_activity(ledger: Ledger, email: str) -> DataFrame:
    """Categorised transactions of the users with exactly this email.

    The user filter runs first, so the fact join sees only that user's few
    accounts, which are broadcast after a bounded count."""
    u = ledger.users.where(F.col("email") == F.lit(email)).select(
        F.col("id").alias("_uid"), F.col("name").alias("user_name"))
    a = ledger.accounts.select(F.col("id").alias("_aid"), F.col("user_id").alias("_owner"),
                               F.col("name").alias("account_name"))
    ua = broadcast_if_small(u.join(a, u._uid == a._owner, "inner"))
    c = broadcast_if_small(base=ledger.categories, df=ledger.categories.select(F.col("id").alias("_cid"),
                                                    F.col("name").alias("category_name")))
    t = ledger.transactions
    return (t.join(ua, t.account_id == ua._aid, "inner")
            .join(c, t.category_id == c._cid, "inner")
            .select("user_name", "account_name", "category_name",
                    F.col("type").alias("transaction_type"), "amount", "transaction_date")
            .orderBy(F.desc("transaction_date")))


def spend_by_category(ledger: Ledger) -> DataFrame:
    """Expense count, total, exactly rounded average and largest amount per
    category id (namesake categories stay apart), largest total first."""
    t = ledger.transactions.where(F.col("type") == "expense")
    per = (t.groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.sum("amount").alias("total_spent"),
                F.max("amount").alias("largest_single_expense")))
    c = broadcast_if_small(base=ledger.categories, df=ledger.categories.select(F.col("id").alias("_cid"),
                                                    F.col("name").alias("category_name")))
    return (per.join(c, per.category_id == c._cid, "inner")
            .select("category_name",
                    F.col("transaction_count").cast(T.LongType()).alias("transaction_count"),
                    F.col("total_spent").cast(SUM_TYPE).alias("total_spent"),
                    rounded_ratio(F.col("total_spent"), F.col("transaction_count"))
                    .cast(SUM_TYPE).alias("average_spent"),
                    F.col("largest_single_expense").cast(MONEY).alias("largest_single_expense"),
                    F.col("category_id"))
            .orderBy(F.desc("total_spent"), F.asc("category_id"))
            .drop("category_id"))


def monthly_cash_flow(ledger: Ledger) -> DataFrame:
    """Income, expense and net per user id and month ('yyyy-MM') with any
    activity; a transfer-only month shows zeros. Ordered by name, month.

    Movements are summed per (account, month) before the joins to accounts and
    users, then re-summed per (user, month)."""
    t = ledger.transactions
    per_account = (t.groupBy("account_id", F.date_format("transaction_date", "yyyy-MM").alias("month"))
                   .agg(F.sum(F.when(F.col("type") == "income", F.col("amount"))).alias("inc"),
                        F.sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("exp")))
    a = ledger.accounts.select(F.col("id").alias("_aid"), F.col("user_id").alias("_uid"))
    u = ledger.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    joined = (per_account.join(a, per_account.account_id == a._aid, "inner")
              .join(u, F.col("_uid") == u.user_id, "inner"))
    out = (joined.groupBy("user_id", "user_name", "month")
           .agg(F.coalesce(F.sum("inc"), F.lit(0)).cast(SUM_TYPE).alias("total_income"),
                F.coalesce(F.sum("exp"), F.lit(0)).cast(SUM_TYPE).alias("total_expense")))
    return (out.select("user_name", "month", "total_income", "total_expense",
                       (F.col("total_income") - F.col("total_expense")).cast(DIFF_TYPE).alias("net_cash_flow"),
                       "user_id")
            .orderBy("user_name", "month", "user_id")
            .drop("user_id"))


def restated_months(ledger: Ledger) -> DataFrame:
    """Months of a user whose income or expense changed after the month was
    over: the sums without the rows entered late, and the sums as they stand.
    A row is late if it was created on or after the first day of the month that
    follows its transaction date. Transfers never count.

    Summed per (account, month) before the joins, like `monthly_cash_flow`."""
    month = F.trunc("transaction_date", "month")
    t = (ledger.transactions.where(F.col("type").isin("income", "expense"))
         .select("account_id", "type", "amount", month.alias("_first"),
                 (F.col("created_at") >= F.add_months(month, 1).cast("timestamp_ntz")).alias("_late")))
    total = lambda kind, rows: F.sum(F.when((F.col("type") == kind) & rows, F.col("amount")))
    on_time, every = ~F.col("_late"), F.lit(True)
    sums = {"closed_income": total("income", on_time), "closed_expense": total("expense", on_time),
            "current_income": total("income", every), "current_expense": total("expense", every)}
    per_account = t.groupBy("account_id", "_first").agg(
        F.count_if("_late").alias("late_count"), *(column.alias(name) for name, column in sums.items()))
    a = ledger.accounts.select(F.col("id").alias("_aid"), F.col("user_id").alias("_uid"))
    u = ledger.users.select(F.col("id").alias("user_id"))
    return (per_account.join(a, per_account.account_id == a._aid).join(u, F.col("_uid") == u.user_id)
            .groupBy("user_id", F.date_format("_first", "yyyy-MM").alias("month"))
            .agg(F.sum("late_count").alias("late_count"),
                 *(F.coalesce(F.sum(name), F.lit(0)).cast(SUM_TYPE).alias(name) for name in sums))
            .where("late_count > 0"))


def above_average_accounts(ledger: Ledger) -> DataFrame:
    """Accounts with a stored balance strictly above the exact mean balance.

    The mean is two scalar subqueries (sum and count), computed once; the test
    `balance * n > total` is exact. `average_balance` is the mean rounded half
    away from zero to cents."""
    a = ledger.accounts
    stats = a.agg(F.sum("balance").alias("total"), F.count(F.lit(1)).alias("n"))
    total = stats.select("total").scalar()
    n = stats.select("n").scalar()
    return (a.where(F.col("balance") * n > total)
            .select("id", "name", "type", "balance",
                    rounded_ratio(total, n).cast(T.DecimalType(16, 2)).alias("average_balance"))
            .orderBy(F.desc("balance"), F.asc("id")))


def running_balance(ledger: Ledger, account_id: int | None = None) -> DataFrame:
    """Balance after each movement from zero, in (date, id) order per account.

    Skew-safe: rows are split by (account, day), so one busy account is spread
    over as many tasks as it has active days. A day's running sum is computed
    inside its own window, and the balance carried in from earlier days comes
    from the much smaller per-day totals, joined back on (account, day).
    Unknown types count as no movement.
    """
    rule = ledger.rule.lenient()
    t = ledger.transactions
    if account_id is not None:
        t = t.where(F.col("account_id") == F.lit(account_id))
    moves = t.select("account_id", "id", "transaction_date", "type", "amount",
                     rule.delta("type", "amount").cast(MONEY).alias("delta"))
    within_day = Window.partitionBy("account_id", "transaction_date").orderBy("id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    moves = moves.withColumn("day_running", F.sum("delta").over(within_day))
    daily = moves.groupBy(F.col("account_id").alias("_a"), F.col("transaction_date").alias("_d")).agg(
        F.sum("delta").alias("_day_total"))
    before = Window.partitionBy("_a").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.withColumn("_carry", F.coalesce(F.sum("_day_total").over(before), F.lit(0)))
    return (moves.join(carried, (moves.account_id == carried._a) & (moves.transaction_date == carried._d))
            .select("account_id", "id", "transaction_date", "type", "amount", "delta",
                    (F.col("_carry") + F.col("day_running")).cast(SUM_TYPE).alias("running_balance"))
            .orderBy("account_id", "transaction_date", "id"))


def top_categories(ledger: Ledger, k: int = 3) -> DataFrame:
    """Each user's `k` highest-spend category names by `rank` (ties share a
    rank and the next skips, so a user can get more than k rows).

    Expenses are summed per (account, category id) before any join. The rank
    window is per user over at most one row per category name, and the rank
    filter is planned as a per-group limit (WindowGroupLimit)."""
    t = ledger.transactions.where(F.col("type") == "expense")
    per = t.groupBy("account_id", "category_id").agg(F.sum("amount").alias("s"))
    c = broadcast_if_small(base=ledger.categories, df=ledger.categories.select(F.col("id").alias("_cid"),
                                                    F.col("name").alias("category_name")))
    a = ledger.accounts.select(F.col("id").alias("_aid"), F.col("user_id").alias("_uid"))
    u = ledger.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    sums = (per.join(c, per.category_id == c._cid, "inner")
            .join(a, per.account_id == a._aid, "inner")
            .join(u, F.col("_uid") == u.user_id, "inner")
            .groupBy("user_id", "user_name", "category_name")
            .agg(F.sum("s").cast(SUM_TYPE).alias("total_spent")))
    w = Window.partitionBy("user_id").orderBy(F.desc("total_spent"))
    return (sums.withColumn("spend_rank", F.rank().over(w))
            .where(F.col("spend_rank") <= k)
            .select("user_name", "category_name", "total_spent",
                    F.col("spend_rank").cast(T.IntegerType()).alias("spend_rank"), "user_id")
            .orderBy("user_name", "spend_rank", "user_id", "category_name")
            .drop("user_id"))


def category_usage(ledger: Ledger) -> DataFrame:
    """Every category with its row count and unsigned total, unused ones with
    zeros; fewest rows first, then name."""
    per = (ledger.transactions.groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    c = ledger.categories
    return (c.join(per, c.id == per.category_id, "left")
            .select("id", "name", "type",
                    F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("transaction_count"),
                    F.coalesce("s", F.lit(0)).cast(SUM_TYPE).alias("total_amount"))
            .orderBy("transaction_count", "name", "id"))


def users_without_accounts(ledger: Ledger) -> DataFrame:
    """Users owning no account, by id (an anti-join)."""
    u, a = ledger.users, ledger.accounts
    return (u.join(a, u.id == a.user_id, "left_anti")
            .select("id", "name", "email").orderBy("id"))
