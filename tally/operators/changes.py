"""Batch changes of transactions, decided like the service decides single
requests, with stored balances kept consistent.

Every change operator takes the opening ledger and the request log, judges
each distinct request of its route against the opening tables (in seq order
where a rule says "earlier"), and returns a `ChangeResult`: the new ledger,
a status row per request, the rejected requests with reason codes, and the
tables its job publishes. Balances move by deltas (before and after images),
never by rereading history, so existing drift is kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.body import Body
from tally.functions.dates import parse_calendar_date
from tally.functions.joins import broadcast_if_small
from tally.functions.money import SUM_TYPE
from tally.ledger import Ledger
from tally.operators import balances as B
from tally.operators.access import (APPLIED, CONFLICT, FORBIDDEN, INVALID, NOT_FOUND, UNKNOWN_ACTOR,
                                    is_admin)
from tally.operators.ids import assign_ids
from tally.operators.requests import errors_of, transaction_rules, unknown_members
from tally.schema import MONEY
from tally.session import cut_lineage
from tally.sources.requests import distinct_requests, routed

TX_COLUMNS = ("id", "account_id", "category_id", "type", "amount", "description",
              "transaction_date", "created_at")


@dataclass
class ChangeResult:
    """Outcome of one batch of changes.

    `writes` holds the rows a job publishes beside the new ledger, `touched` the
    transactions that left or joined the table, and `issued` the ids given out,
    by table."""

    ledger: Ledger
    status: DataFrame
    rejected: DataFrame
    writes: dict[str, DataFrame] = field(default_factory=dict)
    touched: list[DataFrame] = field(default_factory=list)
    issued: dict[str, DataFrame] = field(default_factory=dict)


# --- Deciding requests ---------------------------------------------------------

Check = tuple[Column, str, Column]


def reason(code: str) -> Column:
    return F.array(F.lit(code))


def decide(checks: list[Check]) -> tuple[Column, Column]:
    """Status and reason codes of the first failing check, else 'applied'."""
    status, reasons = None, None
    for cond, s, why in checks:
        c = F.coalesce(cond, F.lit(False))
        status = F.when(c, F.lit(s)) if status is None else status.when(c, F.lit(s))
        reasons = F.when(c, why) if reasons is None else reasons.when(c, why)
    return (status.otherwise(F.lit(APPLIED)),
            reasons.otherwise(F.array().cast("array<string>")))


def route_requests(ledger: Ledger, requests: DataFrame, entity: str, action: str) -> DataFrame:
    """Distinct requests of one route joined to their actor.

    Adds _known (actor exists), _admin (role exactly 'admin'), _bad_path (a
    path id that is not a positive integer) and _unknown (body members outside
    the route's allow-list)."""
    r = routed(distinct_requests(requests)).where((F.col("entity") == entity) & (F.col("action") == action))
    users = ledger.users.select(F.col("id").alias("_actor"), F.col("role").alias("_role"))
    r = r.join(users, r.actor_id == users._actor, "left")
    return (r.withColumn("_known", F.col("_actor").isNotNull())
            .withColumn("_admin", is_admin("_role"))
            .withColumn("_bad_path", F.col("target_text").isNotNull() & F.col("target_id").isNull())
            .withColumn("_unknown", F.when(F.col("obj").isNotNull(), unknown_members())))


def with_earlier(r: DataFrame, key: str = "target_id") -> DataFrame:
    """Adds _earlier: another request of the batch with a lower seq targets
    the same key. Uses the first seq per key (an aggregate), not a window."""
    first = (r.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_ek"))
             .agg(F.min("seq").alias("_first_seq")))
    return (r.join(first, r[key] == first._ek, "left")
            .withColumn("_earlier", F.coalesce(F.col("seq") > F.col("_first_seq"), F.lit(False)))
            .drop("_ek", "_first_seq"))


def invalid_reasons(errors: Column) -> Column:
    """Validation codes, then one 'unknown_field:<name>' per unknown member."""
    unknown = F.coalesce(F.col("_unknown"), F.array().cast("array<string>"))
    return F.concat(errors, F.transform(unknown, lambda x: F.concat(F.lit("unknown_field:"), x)))


def is_invalid(errors: Column) -> Column:
    return (F.size(errors) > 0) | (F.size(F.coalesce(F.col("_unknown"), F.array())) > 0)


def category_rule(type_col: Column, category_id: Column, found: Column, category_type: Column) -> Column:
    """The first broken category check of a (new or merged) row, or null."""
    return (F.when((type_col == "transfer") & category_id.isNotNull(), "transfer_has_category")
            .when((type_col != "transfer") & category_id.isNull(), "category_required")
            .when(category_id.isNotNull() & ~found, "category_not_found")
            .when(category_id.isNotNull() & (category_type != type_col), "category_type_mismatch"))


def rejected_of(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("status") != APPLIED).select("seq", "status", "reasons")


def account_owners(ledger: Ledger, prefix: str) -> DataFrame:
    return ledger.accounts.select(F.col("id").alias(f"{prefix}_id"), F.col("user_id").alias(f"{prefix}_owner"))


def _categories(ledger: Ledger) -> DataFrame:
    return broadcast_if_small(base=ledger.categories, df=ledger.categories.select(F.col("id").alias("_cat_id"),
                                                       F.col("type").alias("_cat_type")))


def _deltas_from_images(before: DataFrame | None, after: DataFrame | None, rule) -> DataFrame:
    """Net per-account delta of removing `before` rows and adding `after` rows."""
    legs = []
    if before is not None:
        legs.append(before.select(F.col("account_id").alias("before_account_id"), F.col("type").alias("before_type"),
                      F.col("amount").alias("before_amount"),
                      F.lit(None).cast("bigint").alias("after_account_id"),
                      F.lit(None).cast("string").alias("after_type"),
                      F.lit(None).cast(MONEY).alias("after_amount")))
    if after is not None:
        legs.append(after.select(F.lit(None).cast("bigint").alias("before_account_id"),
                     F.lit(None).cast("string").alias("before_type"),
                     F.lit(None).cast(MONEY).alias("before_amount"),
                     F.col("account_id").alias("after_account_id"), F.col("type").alias("after_type"),
                     F.col("amount").alias("after_amount")))
    changes = legs[0] if len(legs) == 1 else legs[0].unionByName(legs[1])
    return B.change_deltas(changes, rule)


def _new_balances(ledger: Ledger, deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all accounts with moved balances, only the accounts that moved)."""
    accounts = B.apply_balance_deltas(ledger.accounts, deltas)
    moved = accounts.join(deltas.select(F.col("account_id").alias("_m")), F.col("id") == F.col("_m"),
                          "left_semi")
    return accounts, moved


# --- Transactions ----------------------------------------------------------------

def _new_transaction(b: Body, now: Column) -> list[Column]:
    return [
        b.positive_id("account_id").alias("account_id"),
        b.positive_id("category_id").alias("category_id"),
        b.string("type").alias("type"),
        b.money("amount").alias("amount"),
        b.string("description").alias("description"),
        parse_calendar_date(b.string("transaction_date")).alias("transaction_date"),
        now.cast(T.TimestampNTZType()).alias("created_at"),
    ]


def post_transactions(ledger: Ledger, requests: DataFrame, now: dt.datetime) -> ChangeResult:
    """POST /transactions: validate, check the account's owner, check the
    category rule, append the accepted rows with new ids (after the largest
    stored id, in seq order) and add each row's effect to its account's
    stored balance. Output columns: seq, status, id, account_id."""
    r = route_requests(ledger, requests, "transactions", "create")
    b = Body(F.col("obj"), F.col("sent"))
    errors = errors_of(F.col("obj").isNotNull(), transaction_rules(b, F.lit(False)))
    r = r.withColumn("_errors", errors).select("*", *_new_transaction(b, F.lit(now)))
    owners = account_owners(ledger, "_acc")
    r = r.join(owners, r.account_id == owners._acc_id, "left")
    r = r.join(_categories(ledger), r.category_id == F.col("_cat_id"), "left")
    rule = category_rule(F.col("type"), F.col("category_id"), F.col("_cat_id").isNotNull(), F.col("_cat_type"))
    status, reasons = decide([
        (~F.col("_known"), UNKNOWN_ACTOR, reason("unknown_actor")),
        (is_invalid(F.col("_errors")), INVALID, invalid_reasons(F.col("_errors"))),
        (F.col("_acc_id").isNull(), NOT_FOUND, reason("account_not_found")),
        (~F.col("_admin") & (F.col("_acc_owner") != F.col("actor_id")), FORBIDDEN, reason("account_not_owned")),
        (rule.isNotNull(), INVALID, F.array(rule)),
    ])
    decided = cut_lineage(r.withColumn("status", status).withColumn("reasons", reasons).drop("obj", "body"))
    applied = assign_ids(decided.where(F.col("status") == APPLIED),
                         ledger.last_id("ledger_transactions"))
    new_rows = applied.select(*TX_COLUMNS)
    status_df = (decided.select("seq", "status")
                 .join(applied.select(F.col("seq").alias("_s"), F.col("id"), F.col("account_id")),
                       F.col("seq") == F.col("_s"), "left").drop("_s"))
    deltas = _deltas_from_images(None, new_rows, ledger.rule.lenient())
    accounts, moved = _new_balances(ledger, deltas)
    new = ledger.replace(transactions=ledger.transactions.unionByName(new_rows), accounts=accounts)
    return ChangeResult(new, status_df, rejected_of(decided),
                        {"ledger_transactions_added": new_rows, "accounts_changed": moved},
                        touched=[new_rows], issued={"ledger_transactions": new_rows.select("id")})


def _stored_by_id(ledger: Ledger, ids: DataFrame) -> DataFrame:
    """For requested ids (_k): row count, whether the rows differ, the lowest
    row, the stored rows' effect total and the one owner of all their accounts
    (null if an account is unknown or there are several owners)."""
    t = ledger.transactions
    keys = ids.where(F.col("_k").isNotNull()).distinct()
    owners = account_owners(ledger, "_acc")
    picked = t.join(keys, t.id == keys._k, "left_semi").join(owners, t.account_id == owners._acc_id, "left")
    owner = F.col("_acc_owner")
    row = F.struct(*[F.col(c) for c in TX_COLUMNS])
    return picked.groupBy(F.col("id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_copies"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("_differ"),
        F.min(row).alias("_before"),
        F.when((F.count(owner) == F.count(F.lit(1))) & (F.min(owner) == F.max(owner)), F.min(owner)).alias("_owner"),
        F.sum(ledger.rule.lenient().delta("type", "amount")).alias("_effect"))


def amend_transactions(ledger: Ledger, requests: DataFrame) -> ChangeResult:
    """PATCH /transactions/{id}: merge the sent members into the stored row
    (null clears category_id and description, and leaves account_id and type),
    check the row's and any new account's owner and the category rule of the
    merged row, rewrite the row and move the balances by after minus before
    (on both accounts for a move). Output: seq, status, id, old_account_id,
    new_account_id."""
    r = route_requests(ledger, requests, "transactions", "patch")
    b = Body(F.col("obj"), F.col("sent"))
    r = r.withColumn("_errors", errors_of(F.col("obj").isNotNull(), transaction_rules(b, F.lit(True))))
    r = with_earlier(r)
    stored = _stored_by_id(ledger, r.select(F.col("target_id").alias("_k")))
    r = r.join(stored, r.target_id == stored._sid, "left")
    old = F.col("_before")

    def sent(name):
        return b.present(name)

    def sent_value(name):
        return b.present(name) & ~b.is_null(name)

    merged = [
        F.when(sent_value("account_id"), b.positive_id("account_id")).otherwise(old["account_id"]).alias("m_account_id"),
        F.when(sent("category_id"), b.positive_id("category_id")).otherwise(old["category_id"]).alias("m_category_id"),
        F.when(sent_value("type"), b.string("type")).otherwise(old["type"]).alias("m_type"),
        F.when(sent("amount"), b.money("amount")).otherwise(old["amount"]).alias("m_amount"),
        F.when(sent("description"), b.string("description")).otherwise(old["description"]).alias("m_description"),
        F.when(sent("transaction_date"), parse_calendar_date(b.string("transaction_date")))
        .otherwise(old["transaction_date"]).alias("m_transaction_date"),
    ]
    r = r.select("*", *merged)
    old_owner = account_owners(ledger, "_old")
    new_owner = account_owners(ledger, "_new")
    r = (r.join(old_owner, old["account_id"] == old_owner._old_id, "left")
         .join(new_owner, F.col("m_account_id") == new_owner._new_id, "left")
         .join(_categories(ledger), F.col("m_category_id") == F.col("_cat_id"), "left"))
    moved = F.col("m_account_id") != old["account_id"]
    rule = category_rule(F.col("m_type"), F.col("m_category_id"), F.col("_cat_id").isNotNull(),
                         F.col("_cat_type"))
    status, reasons = decide([
        (~F.col("_known"), UNKNOWN_ACTOR, reason("unknown_actor")),
        (F.col("_bad_path"), NOT_FOUND, reason("bad_path_id")),
        (is_invalid(F.col("_errors")), INVALID, invalid_reasons(F.col("_errors"))),
        (F.col("_sid").isNull(), NOT_FOUND, reason("transaction_not_found")),
        (F.col("_differ") | F.col("_earlier"), CONFLICT,
         F.when(F.col("_differ"), reason("stored_rows_differ")).otherwise(reason("earlier_change"))),
        (~F.col("_admin") & ~F.coalesce(F.col("_old_owner") == F.col("actor_id"), F.lit(False)), FORBIDDEN,
         reason("account_not_owned")),
        (moved & F.col("_new_id").isNull(), NOT_FOUND, reason("new_account_not_found")),
        (moved & ~F.col("_admin") & (F.col("_new_owner") != F.col("actor_id")), FORBIDDEN,
         reason("new_account_not_owned")),
        (rule.isNotNull(), INVALID, F.array(rule)),
    ])
    decided = cut_lineage(r.withColumn("status", status).withColumn("reasons", reasons).drop("obj", "body"))
    applied = decided.where(F.col("status") == APPLIED)
    after = applied.select(F.col("target_id").alias("id"), F.col("m_account_id").alias("account_id"),
                           F.col("m_category_id").alias("category_id"), F.col("m_type").alias("type"),
                           F.col("m_amount").alias("amount"), F.col("m_description").alias("description"),
                           F.col("m_transaction_date").alias("transaction_date"),
                           old["created_at"].alias("created_at"), F.col("_copies"))
    t = ledger.transactions
    changed_ids = after.select(F.col("id").alias("_cid"))
    before_rows = t.join(changed_ids, t.id == changed_ids._cid, "left_semi")
    # Every stored copy of a changed id is rewritten, so balances move once per copy.
    after_rows = after.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))) \
        .select(*TX_COLUMNS)
    deltas = _deltas_from_images(before_rows, after_rows, ledger.rule.lenient())
    accounts, moved_accounts = _new_balances(ledger, deltas)
    new_t = t.join(changed_ids, t.id == changed_ids._cid, "left_anti").unionByName(after_rows)
    status_df = decided.select(
        "seq", "status",
        F.when(F.col("status") == APPLIED, F.col("target_id")).alias("id"),
        F.when(F.col("status") == APPLIED, old["account_id"]).alias("old_account_id"),
        F.when(F.col("status") == APPLIED, F.col("m_account_id")).alias("new_account_id"))
    new = ledger.replace(transactions=new_t, accounts=accounts)
    return ChangeResult(new, status_df, rejected_of(decided),
                        {"ledger_transactions_replaced": after_rows, "accounts_changed": moved_accounts},
                        touched=[before_rows, after_rows])


def delete_transactions(ledger: Ledger, requests: DataFrame) -> ChangeResult:
    """DELETE /transactions/{id}: remove every stored row with the id and add
    `reversed` (minus their summed effect) to the account's stored balance. Rows
    of one id may lie on several accounts; the actor then needs access to each.
    Output: seq, status, id, account_id, reversed."""
    r = route_requests(ledger, requests, "transactions", "delete")
    r = with_earlier(r)
    stored = _stored_by_id(ledger, r.select(F.col("target_id").alias("_k")))
    r = r.join(stored, r.target_id == stored._sid, "left")
    status, reasons = decide([
        (~F.col("_known"), UNKNOWN_ACTOR, reason("unknown_actor")),
        (F.col("_bad_path"), NOT_FOUND, reason("bad_path_id")),
        (F.col("_sid").isNull(), NOT_FOUND, reason("transaction_not_found")),
        (~F.col("_admin") & ~F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False)), FORBIDDEN,
         reason("account_not_owned")),
        (F.col("_earlier"), CONFLICT, reason("earlier_change")),
    ])
    decided = cut_lineage(r.withColumn("status", status).withColumn("reasons", reasons).drop("obj", "body"))
    ok = F.col("status") == APPLIED
    status_df = decided.select(
        "seq", "status", F.when(ok, F.col("target_id")).alias("id"),
        F.when(ok, F.col("_before")["account_id"]).alias("account_id"),
        F.when(ok, (-F.col("_effect")).cast(SUM_TYPE)).alias("reversed"))
    t = ledger.transactions
    gone = decided.where(ok).select(F.col("target_id").alias("_gid"))
    removed = t.join(gone, t.id == gone._gid, "left_semi")
    deltas = _deltas_from_images(removed, None, ledger.rule.lenient())
    accounts, moved = _new_balances(ledger, deltas)
    new = ledger.replace(transactions=t.join(gone, t.id == gone._gid, "left_anti"), accounts=accounts)
    return ChangeResult(new, status_df, rejected_of(decided),
                        {"ledger_transactions_removed": removed, "accounts_changed": moved}, touched=[removed])
