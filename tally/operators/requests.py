"""Field rules over request bodies, re-aimed as data-quality jobs.

Each validator adds an `errors` array listing every broken rule of a body, in
a fixed order, so one pass reports all problems of a request. Create requests
check every field; patch requests check only the members sent. A body that is
not one JSON object gets the single code `malformed`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions.body import Body, blank_after_trim
from tally.functions.dates import parse_calendar_date
from tally.sources.requests import routed

MALFORMED = "malformed"

# Allowed body members per route kind; anything else is an unknown field.
TRANSACTION_FIELDS = ("account_id", "category_id", "type", "amount", "description", "transaction_date")
ACCOUNT_FIELDS = ("name", "type")
CATEGORY_FIELDS = ("name", "type")
USER_FIELDS = ("name", "email", "password", "role")
REGISTER_FIELDS = ("name", "email", "password")

# local@domain: one '@', no white space, and a dot inside the domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.][^@\s]*\.[^@\s]*[^@\s.]\z"

Rule = tuple[str, Column]


def errors_of(obj_ok: Column, rules: Sequence[Rule]) -> Column:
    """The codes of the broken rules in order, or ['malformed'] without an object body."""
    codes = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code))
                                      for code, c in rules]))
    return F.when(obj_ok, codes).otherwise(F.array(F.lit(MALFORMED)))


def _required(b: Body, name: str, partial: Column, broken: Column, null_breaks: bool = True) -> Column:
    """Broken when checked: always on create; on a patch only when sent (and
    a JSON null then breaks the rule only if `null_breaks`)."""
    sent_ok = b.present(name) & ~b.is_null(name) if not null_breaks else b.present(name)
    return F.when(partial, sent_ok & broken).otherwise(broken)


def _optional(b: Body, name: str, broken: Column) -> Column:
    """Checked only when sent with a non-null value, create or patch."""
    return b.present(name) & ~b.is_null(name) & broken


def _length_outside(text: Column, lo: int, hi: int) -> Column:
    return (F.length(text) < lo) | (F.length(text) > hi)


def transaction_rules(b: Body, partial: Column) -> list[Rule]:
    amount = b.number("amount")
    amount_bad = (amount.isNull() | ~(amount > 0) | (amount > F.lit(S.AMOUNT_MAX).cast("decimal(38,10)"))
                  | (amount != F.round(amount, 2)))
    desc = b.string("description")
    date = parse_calendar_date(b.string("transaction_date"))
    return [
        ("account_id_invalid", _required(b, "account_id", partial, b.positive_id("account_id").isNull(),
                                         null_breaks=False)),
        ("category_id_invalid", _optional(b, "category_id", b.positive_id("category_id").isNull())),
        ("type_invalid", _required(b, "type", partial, ~F.coalesce(
            b.string("type").isin(*S.TRANSACTION_TYPES), F.lit(False)), null_breaks=False)),
        ("amount_invalid", _required(b, "amount", partial, amount_bad)),
        ("description_invalid", _optional(b, "description",
                                          desc.isNull() | (F.length(desc) > S.DESCRIPTION_MAX))),
        ("transaction_date_invalid", _required(b, "transaction_date", partial, date.isNull())),
    ]


def account_rules(b: Body, partial: Column) -> list[Rule]:
    name = b.string("name")
    return [
        ("name_invalid", _required(b, "name", partial,
                                   name.isNull() | _length_outside(name, 1, S.ACCOUNT_NAME_MAX))),
        ("type_invalid", _required(b, "type", partial,
                                   ~F.coalesce(b.string("type").isin(*S.ACCOUNT_TYPES), F.lit(False)))),
    ]


def category_rules(b: Body, partial: Column) -> list[Rule]:
    name = b.string("name")
    return [
        ("name_invalid", _required(b, "name", partial,
                                   name.isNull() | _length_outside(name, 1, S.CATEGORY_NAME_MAX))),
        ("type_invalid", _required(b, "type", partial,
                                   ~F.coalesce(b.string("type").isin(*S.CATEGORY_TYPES), F.lit(False)))),
    ]


def is_email(text: Column) -> Column:
    return (F.length(text) <= S.EMAIL_MAX) & text.rlike(EMAIL_PATTERN)


def user_rules(b: Body, partial: Column) -> list[Rule]:
    name = b.string("name")
    email = b.string("email")
    return [
        ("name_invalid", _required(b, "name", partial,
                                   name.isNull() | _length_outside(name, 1, S.USER_NAME_MAX))),
        ("email_invalid", _required(b, "email", partial,
                                    ~F.coalesce(is_email(email), F.lit(False)))),
        ("role_invalid", b.present("role") & ~F.coalesce(b.string("role").isin(*S.ROLES), F.lit(False))),
    ]


def _route(df: DataFrame, entity: str, create_actions: Sequence[str]) -> DataFrame:
    """Create (and register) requests and patches of one entity."""
    return df.where((F.col("entity") == entity) & F.col("action").isin(*create_actions, "patch")) \
        if entity != "users" else \
        df.where(((F.col("entity") == "users") & F.col("action").isin("create", "patch"))
                 | ((F.col("entity") == "auth") & (F.col("action") == "register")))


def with_errors(df: DataFrame, rules: Callable[[Body, Column], list[Rule]],
                extra: Sequence[Rule] = ()) -> DataFrame:
    """Add `errors` to routed requests; `extra` rules are appended in order."""
    b = Body(F.col("obj"), F.col("sent"))
    partial = F.col("action") == "patch"
    return df.withColumn("errors", errors_of(F.col("obj").isNotNull(), [*rules(b, partial), *extra]))


def validate_transactions(requests: DataFrame) -> DataFrame:
    """seq, errors for every POST /transactions and PATCH /transactions/{id}
    row (repeated rows each time)."""
    return with_errors(_route(routed(requests), "transactions", ["create"]), transaction_rules) \
        .select("seq", "errors")


def validate_accounts(requests: DataFrame) -> DataFrame:
    return with_errors(_route(routed(requests), "accounts", ["create"]), account_rules).select("seq", "errors")


def validate_categories(requests: DataFrame) -> DataFrame:
    return with_errors(_route(routed(requests), "categories", ["create"]), category_rules) \
        .select("seq", "errors")


def validate_users(requests: DataFrame) -> DataFrame:
    return with_errors(_route(routed(requests), "users", ["create"]), user_rules).select("seq", "errors")


def allowed_fields() -> Column:
    """The allowed member names of each request's route, or null when the
    route takes no body fields."""
    e, a = F.col("entity"), F.col("action")
    def arr(names):
        return F.array(*[F.lit(x) for x in names])
    writes = a.isin("create", "patch")
    return (F.when((e == "transactions") & writes, arr(TRANSACTION_FIELDS))
            .when((e == "accounts") & writes, arr(ACCOUNT_FIELDS))
            .when((e == "categories") & writes, arr(CATEGORY_FIELDS))
            .when((e == "users") & writes, arr(USER_FIELDS))
            .when((e == "auth") & (a == "register"), arr(REGISTER_FIELDS))
            .otherwise(F.array().cast("array<string>")))


def unknown_members() -> Column:
    """Sent member names outside the route's allow-list, ascending, distinct."""
    return F.array_sort(F.array_except(F.col("sent"), allowed_fields()))


def unknown_fields(requests: DataFrame) -> DataFrame:
    """seq, unknown for POST and PATCH rows whose object body has members
    outside the route's allowed list (repeated rows each time)."""
    r = routed(requests).where(F.col("method").isin("POST", "PATCH") & F.col("obj").isNotNull())
    return (r.select("seq", unknown_members().alias("unknown"))
            .where(F.size("unknown") > 0))


def parse_calendar_dates(requests: DataFrame) -> DataFrame:
    """seq, raw, parsed, valid for transaction create and patch bodies with a
    string member transaction_date (repeated rows each time)."""
    r = routed(requests).where((F.col("entity") == "transactions") & F.col("action").isin("create", "patch"))
    b = Body(F.col("obj"), F.col("sent"))
    raw = b.string("transaction_date")
    return (r.where(raw.isNotNull())
            .select("seq", raw.alias("raw"), parse_calendar_date(raw).alias("parsed"))
            .withColumn("valid", F.col("parsed").isNotNull()))


def custom_rules_example(b: Body) -> list[Rule]:
    """Two caller rules for transaction creates: a description that is blank
    after trimming, and a valid date after the UTC day the request arrived."""
    desc = b.string("description")
    day = parse_calendar_date(b.string("transaction_date"))
    return [
        ("description_empty", blank_after_trim(desc)),
        ("future_date", day > F.to_date(F.col("received_at"))),
    ]


def custom_validation_rule(requests: DataFrame,
                           rules: Callable[[Body], list[Rule]] = custom_rules_example) -> DataFrame:
    """Transaction create validation with caller-defined named checks appended
    after the built-in codes. A rule whose inputs are missing or invalid
    evaluates to null and does not fire."""
    r = routed(requests).where((F.col("entity") == "transactions") & (F.col("action") == "create"))
    b = Body(F.col("obj"), F.col("sent"))
    return with_errors(r, transaction_rules, rules(b)).select("seq", "errors")
