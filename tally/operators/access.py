"""Actors, ownership and access verdicts.

Scoping by owner is data filtering, not a security boundary: anyone who can
read the files can read every row. The verdicts reproduce the service's order
of checks so that audits and batch changes decide exactly as it would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN = "admin"

# Verdicts and change statuses.
OK = "ok"
APPLIED = "applied"
UNKNOWN_ACTOR = "unknown_actor"
FORBIDDEN = "forbidden"
NOT_FOUND = "not_found"
INVALID = "invalid"
CONFLICT = "conflict"


class AccessDenied(PermissionError):
    """A parameterised read by an actor who may not make it."""

    def __init__(self, status: str, detail: str = ""):
        super().__init__(f"{status}: {detail}" if detail else status)
        self.status = status


class InvalidRequest(ValueError):
    """A parameterised read with a filter value that breaks its rule."""


def actor_role(users: DataFrame, actor_id: int | None) -> str:
    """The stored role of one actor; raises `AccessDenied(unknown_actor)`.

    Looks up a single key, so at most a couple of rows reach the driver."""
    if actor_id is None:
        raise AccessDenied(UNKNOWN_ACTOR, "no actor")
    rows = users.where(F.col("id") == F.lit(actor_id)).select("role").limit(2).collect()
    if not rows:
        raise AccessDenied(UNKNOWN_ACTOR, f"user {actor_id} does not exist")
    return rows[0]["role"]


def is_admin(role: Column | str | None) -> Column:
    """Role is exactly 'admin' (case and spaces matter); null is not admin."""
    c = F.col(role) if isinstance(role, str) else role
    return F.coalesce(c == F.lit(ADMIN), F.lit(False))


def first_failure(*checks: tuple[Column, str], otherwise: str | Column | None = OK) -> Column:
    """An ordered `when` chain: the status of the first check that is true.

    A check that evaluates to null counts as passed."""
    out = None
    for cond, status in checks:
        c = F.coalesce(cond, F.lit(False))
        s = F.lit(status) if isinstance(status, str) else status
        out = F.when(c, s) if out is None else out.when(c, s)
    other = F.lit(otherwise) if isinstance(otherwise, str) or otherwise is None else otherwise
    return out.otherwise(other) if out is not None else other


# --- Access verdicts over the request log ------------------------------------

def query_params(query: Column) -> Column:
    """Query string 'a=1&b=2' as array<struct<k, v>>; a parameter without '='
    has a null value. Names and values are URL-decoded (null when badly
    encoded)."""
    parts = F.filter(F.split(query, "&"), lambda x: x != F.lit(""))
    return F.transform(parts, lambda x: F.struct(
        F.try_url_decode(F.substring_index(x, "=", 1)).alias("k"),
        F.when(F.instr(x, "=") > 0, F.try_url_decode(F.regexp_replace(x, "^[^=]*=", ""))).alias("v")))


def param(params: Column, name: str) -> Column:
    """The value of the first parameter called `name`, or null."""
    return F.get(F.filter(params, lambda p: p["k"] == F.lit(name)), 0)["v"]


def _stored_owners(ledger, requested: DataFrame) -> DataFrame:
    """For requested transaction ids (column _tx): whether a row exists and
    the account of the stored row (lowest account id when rows differ)."""
    t = ledger.transactions
    keys = requested.select(F.col("_tx").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (t.join(keys, t.id == keys._k, "left_semi")
            .groupBy(F.col("id").alias("_tx_id"))
            .agg(F.min("account_id").alias("_tx_account")))


def _look_up(r: DataFrame, rows: DataFrame, key: Column, row_id: str) -> DataFrame:
    """`r` with the row of `rows` whose `row_id` is `key`, if any.

    Most requests need only some lookups, so most keys are null. Each of those
    gets a key of its own that no id equals: alike, they would all be sent to
    one task."""
    own = F.coalesce(key.cast("string"), F.concat(F.lit("none "), F.coalesce("seq", F.lit(0))))
    return r.join(rows, own == rows[row_id].cast("string"), "left")


def with_access_facts(ledger, r: DataFrame) -> DataFrame:
    """Join routed requests to what their verdicts depend on: the actor's
    role, the targeted row and the owner of the account involved.

    Adds _actor_known, _admin, _tx_found, _acct_key, _acct_found, _owner,
    _user_found, _cat_found. Each lookup is a left join on a key that is null
    for requests that do not need it (see `_look_up`)."""
    from tally.functions.body import Body
    users = ledger.users.select(F.col("id").alias("_actor"), F.col("role").alias("_role"))
    r = _look_up(r, users, F.col("actor_id"), "_actor")
    b = Body(F.col("obj"), F.col("sent"))
    e, a = F.col("entity"), F.col("action")
    r = r.withColumn("_tx", F.when((e == "transactions") & a.isin("read", "patch", "delete"),
                                   F.col("target_id")))
    owners = _stored_owners(ledger, r)
    r = _look_up(r, owners, F.col("_tx"), "_tx_id")
    search_account = param(query_params(F.col("query")), "account_id")
    from tally.sources.requests import positive_bigint
    acct_key = (F.when(e == "accounts", F.col("target_id"))
                .when((e == "transactions") & (a == "create"), b.positive_id("account_id"))
                .when((e == "transactions") & (a == "search"), positive_bigint(search_account))
                .when(F.col("_tx").isNotNull(), F.col("_tx_account")))
    r = r.withColumn("_acct_key", acct_key).withColumn("_search_account", search_account)
    accounts = ledger.accounts.select(F.col("id").alias("_acct_id"), F.col("user_id").alias("_owner"))
    r = _look_up(r, accounts, F.col("_acct_key"), "_acct_id")
    target_users = ledger.users.select(F.col("id").alias("_target_user"))
    r = _look_up(r, target_users, F.when(e == "users", F.col("target_id")), "_target_user")
    cats = ledger.categories.select(F.col("id").alias("_target_cat"))
    r = _look_up(r, cats, F.when(e == "categories", F.col("target_id")), "_target_cat")
    return (r.withColumn("_actor_known", F.col("_actor").isNotNull())
            .withColumn("_admin", is_admin("_role"))
            .withColumn("_tx_found", F.col("_tx_id").isNotNull())
            .withColumn("_acct_found", F.col("_acct_id").isNotNull())
            .withColumn("_user_found", F.col("_target_user").isNotNull())
            .withColumn("_cat_found", F.col("_target_cat").isNotNull()))


def verdict() -> Column:
    """The access verdict of a request, from the columns of `with_access_facts`.

    Order: registration needs no actor; an unknown actor; a path id that is not
    a positive integer (except for recalculation, which checks the admin role
    first); then the route's own checks."""
    e, a = F.col("entity"), F.col("action")
    admin, owner_ok = F.col("_admin"), F.col("_admin") | (F.col("_owner") == F.col("actor_id"))
    bad_path_id = F.col("target_text").isNotNull() & F.col("target_id").isNull() & (a != "recalculate")
    account_checks = [(~F.col("_acct_found"), NOT_FOUND), (~owner_ok, FORBIDDEN)]

    def route(cond: Column, checks: list) -> list:
        return [(cond & c, s) for c, s in checks]

    acc, tx, usr, cat = e == "accounts", e == "transactions", e == "users", e == "categories"
    by_id = a.isin("read", "patch", "delete")
    checks = [
        ((e == "auth") & (a == "register"), OK),
        (~F.col("_actor_known"), UNKNOWN_ACTOR),
        (bad_path_id, NOT_FOUND),
        *route(acc & by_id, account_checks),
        *route(acc & (a == "recalculate"), [(~admin, FORBIDDEN), (~F.col("_acct_found"), NOT_FOUND)]),
        *route(tx & (a == "create"), account_checks),
        *route(tx & (a == "search") & F.col("_search_account").isNotNull(), account_checks),
        *route(tx & by_id, [(~F.col("_tx_found"), NOT_FOUND), *account_checks]),
        *route(usr & by_id, [(~admin & (F.col("target_id") != F.col("actor_id")), FORBIDDEN),
                             (~F.col("_user_found"), NOT_FOUND)]),
        *route(usr & a.isin("create", "list"), [(~admin, FORBIDDEN)]),
        *route(cat & a.isin("create", "patch", "delete"), [(~admin, FORBIDDEN)]),
        *route(cat & a.isin("patch", "delete"), [(~F.col("_cat_found"), NOT_FOUND)]),
    ]
    return first_failure(*checks, otherwise=OK)


def check_access(ledger, requests: DataFrame) -> DataFrame:
    """seq, verdict for every request row (repeated rows each time), from the
    current roles and owners."""
    from tally.sources.requests import routed
    return with_access_facts(ledger, routed(requests)).select("seq", verdict().alias("verdict"))


def lookup_rows(ledger, requests: DataFrame) -> DataFrame:
    """Transactions fetched by id in GET /transactions/{id} requests.

    One row per distinct (seq, actor_id, id) key and stored row with that id
    (a key matching none gives one row of nulls): seq, id, found, verdict,
    account_id, amount. account_id and amount are shown only when the verdict
    is 'ok'."""
    from tally.sources.requests import routed
    r = routed(requests).where((F.col("entity") == "transactions") & (F.col("action") == "read")
                               & F.col("target_id").isNotNull())
    keys = r.select("seq", "actor_id", F.col("target_id").alias("id")).distinct()
    t = ledger.transactions.select(F.col("id").alias("_tid"), F.col("account_id").alias("_ta"),
                                   F.col("amount").alias("_amt"))
    users = ledger.users.select(F.col("id").alias("_actor"), F.col("role").alias("_role"))
    accounts = ledger.accounts.select(F.col("id").alias("_aid"), F.col("user_id").alias("_owner"))
    j = (keys.join(t, keys.id == t._tid, "left")
         .join(users, keys.actor_id == users._actor, "left")
         .join(accounts, F.col("_ta") == accounts._aid, "left"))
    found = F.col("_tid").isNotNull()
    v = first_failure(
        (F.col("_actor").isNull(), UNKNOWN_ACTOR),
        (~found, NOT_FOUND),
        (F.col("_aid").isNull(), NOT_FOUND),
        (~(is_admin("_role") | (F.col("_owner") == F.col("actor_id"))), FORBIDDEN),
        otherwise=OK)
    ok = v == OK
    return j.select("seq", "id", found.alias("found"), v.alias("verdict"),
                    F.when(ok, F.col("_ta")).alias("account_id"),
                    F.when(ok, F.col("_amt")).alias("amount"))
