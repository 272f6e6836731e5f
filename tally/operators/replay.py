"""Replaying the whole transaction request log in seq order.

Each change must see the last accepted state, but a transaction request only
depends on static facts (the actor's role, account owners, category types)
and on the current state of the one transaction it targets. So the log splits
by transaction id: creates are decided in one pass (they depend on static
facts only) and numbered in seq order; then the events (each id's stored row,
its create and its later patches and deletes) are hash-partitioned by id and
sorted by (id, seq), and one pass over each partition (`mapInArrow`) folds
every id in order, holding only the current id's state. Deltas telescope: only the
first image (the stored rows) and the last image of each id move balances.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tally.functions.body import Body
from tally.functions.dates import parse_calendar_date
from tally.ledger import Ledger
from tally.operators.access import APPLIED, CONFLICT, FORBIDDEN, INVALID, NOT_FOUND, UNKNOWN_ACTOR
from tally.operators.changes import (TX_COLUMNS, ChangeResult, _categories, _deltas_from_images, _new_balances,
                                     _new_transaction, _stored_by_id, account_owners, category_rule, decide,
                                     invalid_reasons, is_invalid, reason, route_requests)
from tally.operators.ids import assign_ids
from tally.operators.requests import errors_of, transaction_rules
from tally.session import cut_lineage

EVENT_FIELDS = ["kind", "seq", "id", "actor_id", "admin", "s_account", "s_category", "s_type", "s_amount",
                "s_description", "s_date", "account_id", "category_id", "type", "amount", "description",
                "transaction_date", "created_at", "account_found", "owner", "category_found", "category_type",
                "copies", "differ"]

FOLD_SCHEMA = ("row_kind string, seq long, id long, status string, reason string, old_account_id long, "
               "new_account_id long, account_id long, category_id long, type string, amount decimal(12,2), "
               "description string, transaction_date date, created_at timestamp_ntz, copies long, "
               "owner long, gone boolean")


def _effect(t: str | None, amount) -> Decimal:
    if amount is None:
        return Decimal(0)
    if t == "income":
        return Decimal(amount)
    if t == "expense":
        return -Decimal(amount)
    return Decimal(0)


def _rule_break(row: dict) -> str | None:
    t, c = row["type"], row["category_id"]
    if t == "transfer" and c is not None:
        return "transfer_has_category"
    if t != "transfer" and c is None:
        return "category_required"
    if c is not None and not row["category_found"]:
        return "category_not_found"
    if c is not None and row["category_type"] != t:
        return "category_type_mismatch"
    return None


ROW_KEYS = ("account_id", "category_id", "type", "amount", "description", "transaction_date", "created_at",
            "owner", "category_found", "category_type")


class _IdFold:
    """The fold of one transaction id: its state and the rows it emits."""

    def __init__(self, tx_id: int):
        self.id = tx_id
        self.state, self.copies, self.differ, self.changed = None, 1, False, False

    def step(self, ev: dict) -> dict | None:
        kind = ev["kind"]
        if kind == "stored":
            self.state = {k: ev[k] for k in ROW_KEYS}
            self.copies, self.differ = int(ev["copies"]), bool(ev["differ"])
            return None
        if kind == "create":
            self.state = {k: ev[k] for k in ROW_KEYS}
            self.copies, self.differ, self.changed = 1, False, True
            return None
        state = self.state
        status, why, old_acc, new_acc = APPLIED, None, None, None
        actor, admin = ev["actor_id"], bool(ev["admin"])
        if state is None:
            status, why = NOT_FOUND, "transaction_not_found"
        elif self.differ:
            status, why = CONFLICT, "stored_rows_differ"
        elif not admin and state["owner"] != actor:
            status, why = FORBIDDEN, "account_not_owned"
        elif kind == "delete":
            old_acc = state["account_id"]
            self.state, self.changed = None, True
        else:
            merged = dict(state)
            for flag, name in (("s_account", "account_id"), ("s_type", "type"), ("s_amount", "amount"),
                               ("s_description", "description"), ("s_date", "transaction_date")):
                if ev[flag]:
                    merged[name] = ev[name]
            if ev["s_category"]:
                for name in ("category_id", "category_found", "category_type"):
                    merged[name] = ev[name]
            moved = merged["account_id"] != state["account_id"]
            if moved and not ev["account_found"]:
                status, why = NOT_FOUND, "new_account_not_found"
            elif moved and not admin and ev["owner"] != actor:
                status, why = FORBIDDEN, "new_account_not_owned"
            else:
                if moved:
                    merged["owner"] = ev["owner"]
                broken = _rule_break(merged)
                if broken:
                    status, why = INVALID, broken
                else:
                    old_acc, new_acc = state["account_id"], merged["account_id"]
                    self.state, self.changed = merged, True
        return {"row_kind": "status", "seq": ev["seq"], "id": self.id, "status": status, "reason": why,
                "old_account_id": old_acc, "new_account_id": new_acc}

    def final(self) -> dict | None:
        if not self.changed:
            return None
        out = {"row_kind": "final", "id": self.id, "copies": self.copies, "gone": self.state is None}
        if self.state is not None:
            out.update({k: self.state[k] for k in ROW_KEYS if k not in ("category_found", "category_type")})
        return out


def fold_partition(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold events that arrive sorted by (id, seq) within the partition: each id
    in one pass, in O(its events), holding only the current id's state. An id may
    span Arrow batches. Values stay Python integers and decimals, so none is rounded."""
    current = None
    for batch in batches:
        out = []
        for ev in batch.to_pylist():
            if current is None or current.id != ev["id"]:
                if current is not None:
                    done = current.final()
                    if done:
                        out.append(done)
                current = _IdFold(ev["id"])
            emitted = current.step(ev)
            if emitted:
                out.append(emitted)
        yield pa.RecordBatch.from_pylist(out, schema)
    if current is not None:
        done = current.final()
        if done:
            yield pa.RecordBatch.from_pylist([done], schema)


def apply_request_log(ledger: Ledger, requests: DataFrame, now: dt.datetime) -> ChangeResult:
    """Apply every transaction create, patch and delete of the log in seq
    order. Returns per-request statuses (seq, status, id, account_id,
    reasons), the new ledger and what to publish. New ids follow the last one ever
    given out."""
    b = Body(F.col("obj"), F.col("sent"))
    # Creates: static decisions, exactly as a single batch of posts.
    cr = route_requests(ledger, requests, "transactions", "create")
    cr = cr.withColumn("_errors", errors_of(F.col("obj").isNotNull(), transaction_rules(b, F.lit(False))))
    cr = cr.select("*", *_new_transaction(b, F.lit(now)))
    owners = account_owners(ledger, "_acc")
    cr = cr.join(owners, cr.account_id == owners._acc_id, "left").join(
        _categories(ledger), F.col("category_id") == F.col("_cat_id"), "left")
    rule = category_rule(F.col("type"), F.col("category_id"), F.col("_cat_id").isNotNull(), F.col("_cat_type"))
    status, reasons = decide([
        (~F.col("_known"), UNKNOWN_ACTOR, reason("unknown_actor")),
        (is_invalid(F.col("_errors")), INVALID, invalid_reasons(F.col("_errors"))),
        (F.col("_acc_id").isNull(), NOT_FOUND, reason("account_not_found")),
        (~F.col("_admin") & (F.col("_acc_owner") != F.col("actor_id")), FORBIDDEN, reason("account_not_owned")),
        (rule.isNotNull(), INVALID, F.array(rule)),
    ])
    creates = cut_lineage(cr.withColumn("status", status).withColumn("reasons", reasons).drop("obj", "body"))
    created = assign_ids(creates.where(F.col("status") == APPLIED),
                         ledger.last_id("ledger_transactions"))

    # Patches and deletes: static checks first; survivors go into the fold.
    pa = route_requests(ledger, requests, "transactions", "patch").withColumn("kind", F.lit("patch"))
    de = route_requests(ledger, requests, "transactions", "delete").withColumn("kind", F.lit("delete"))
    ch = pa.unionByName(de)
    patch_errors = errors_of(F.col("obj").isNotNull(), transaction_rules(b, F.lit(True)))
    ch = ch.withColumn("_errors", F.when(F.col("kind") == "patch", patch_errors).otherwise(F.array().cast("array<string>")))
    sv = b.present
    ch = ch.select(
        "*",
        (sv("account_id") & ~b.is_null("account_id")).alias("s_account"), sv("category_id").alias("s_category"),
        (sv("type") & ~b.is_null("type")).alias("s_type"), sv("amount").alias("s_amount"),
        sv("description").alias("s_description"), sv("transaction_date").alias("s_date"),
        b.positive_id("account_id").alias("v_account"), b.positive_id("category_id").alias("v_category"),
        b.string("type").alias("v_type"), b.money("amount").alias("v_amount"),
        b.string("description").alias("v_description"),
        parse_calendar_date(b.string("transaction_date")).alias("v_date"))
    pstatus, preasons = decide([
        (~F.col("_known"), UNKNOWN_ACTOR, reason("unknown_actor")),
        (F.col("_bad_path"), NOT_FOUND, reason("bad_path_id")),
        (is_invalid(F.col("_errors")), INVALID, invalid_reasons(F.col("_errors"))),
    ])
    ch = cut_lineage(ch.withColumn("status", pstatus).withColumn("reasons", preasons).drop("obj", "body"))
    live = ch.where(F.col("status") == APPLIED)
    live = (live.join(owners, live.v_account == owners._acc_id, "left")
            .join(_categories(ledger), F.col("v_category") == F.col("_cat_id"), "left"))
    change_events = live.select(
        "kind", "seq", F.col("target_id").alias("id"), "actor_id", F.col("_admin").alias("admin"),
        "s_account", "s_category", "s_type", "s_amount", "s_description", "s_date",
        F.col("v_account").alias("account_id"), F.col("v_category").alias("category_id"),
        F.col("v_type").alias("type"), F.col("v_amount").alias("amount"),
        F.col("v_description").alias("description"), F.col("v_date").alias("transaction_date"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.col("_acc_id").isNotNull().alias("account_found"), F.col("_acc_owner").alias("owner"),
        F.col("_cat_id").isNotNull().alias("category_found"), F.col("_cat_type").alias("category_type"),
        F.lit(None).cast("long").alias("copies"), F.lit(None).cast("boolean").alias("differ"))

    stored = _stored_by_id(ledger, live.select(F.col("target_id").alias("_k")))
    s = stored.select("_sid", "_copies", "_differ", "_before.*")
    s = (s.join(owners, s.account_id == owners._acc_id, "left")
         .join(_categories(ledger), s.category_id == F.col("_cat_id"), "left"))
    false, none = F.lit(False), F.lit(None)
    stored_events = s.select(
        F.lit("stored").alias("kind"), F.lit(-1).cast("long").alias("seq"), F.col("_sid").alias("id"),
        none.cast("long").alias("actor_id"), false.alias("admin"), false.alias("s_account"),
        false.alias("s_category"), false.alias("s_type"), false.alias("s_amount"), false.alias("s_description"),
        false.alias("s_date"), "account_id", "category_id", "type", "amount", "description", "transaction_date",
        "created_at", F.col("_acc_id").isNotNull().alias("account_found"), F.col("_acc_owner").alias("owner"),
        F.col("_cat_id").isNotNull().alias("category_found"), F.col("_cat_type").alias("category_type"),
        F.col("_copies").cast("long").alias("copies"), F.col("_differ").alias("differ"))
    create_events = created.select(
        F.lit("create").alias("kind"), "seq", "id", "actor_id", F.col("_admin").alias("admin"),
        false.alias("s_account"), false.alias("s_category"), false.alias("s_type"), false.alias("s_amount"),
        false.alias("s_description"), false.alias("s_date"), "account_id", "category_id", "type", "amount",
        "description", "transaction_date", "created_at", F.lit(True).alias("account_found"),
        F.col("_acc_owner").alias("owner"), F.col("_cat_id").isNotNull().alias("category_found"),
        F.col("_cat_type").alias("category_type"), F.lit(1).cast("long").alias("copies"),
        false.alias("differ"))
    events = stored_events.unionByName(create_events).unionByName(change_events)
    schema = to_arrow_schema(T.StructType.fromDDL(FOLD_SCHEMA))
    folded = cut_lineage(events.repartition("id").sortWithinPartitions("id", "seq")
                         .mapInArrow(lambda batches: fold_partition(batches, schema), FOLD_SCHEMA))

    fold_status = folded.where(F.col("row_kind") == "status")
    finals = folded.where(F.col("row_kind") == "final")
    statuses = (creates.select("seq", "status", "reasons")
                .join(created.select(F.col("seq").alias("_s"), "id", "account_id"), F.col("seq") == F.col("_s"), "left")
                .drop("_s")
                .unionByName(ch.where(F.col("status") != APPLIED).select(
                    "seq", "status", "reasons", F.lit(None).cast("long").alias("id"),
                    F.lit(None).cast("long").alias("account_id")))
                .unionByName(fold_status.select(
                    "seq", "status",
                    F.when(F.col("reason").isNull(), F.array().cast("array<string>"))
                    .otherwise(F.array("reason")).alias("reasons"),
                    F.when(F.col("status") == APPLIED, F.col("id")).alias("id"),
                    F.when(F.col("status") == APPLIED, F.coalesce("new_account_id", "old_account_id"))
                    .alias("account_id"))))

    t = ledger.transactions
    changed_ids = finals.select(F.col("id").alias("_cid"))
    before_rows = t.join(changed_ids, t.id == changed_ids._cid, "left_semi")
    after_rows = (finals.where(~F.col("gone"))
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
                  .select(*TX_COLUMNS))
    deltas = _deltas_from_images(before_rows, after_rows, ledger.rule.lenient())
    accounts, moved = _new_balances(ledger, deltas)
    new_t = t.join(changed_ids, t.id == changed_ids._cid, "left_anti").unionByName(after_rows)
    new = ledger.replace(transactions=new_t, accounts=accounts)
    rejected = statuses.where(F.col("status") != APPLIED).select("seq", "status", "reasons")
    return ChangeResult(new, statuses.select("seq", "status", "id", "account_id", "reasons"), rejected,
                        {"ledger_transactions_replaced": after_rows,
                         "ledger_transactions_changed_ids": changed_ids.withColumnRenamed("_cid", "id"),
                         "accounts_changed": moved,
                         "account_deltas": deltas},
                        touched=[before_rows, after_rows], issued={"ledger_transactions": created.select("id")})
