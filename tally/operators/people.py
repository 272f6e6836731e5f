"""Merging people who registered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally import schema as S
from tally.ledger import Ledger
from tally.operators.requests import is_email

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# How a renamed account ends: its id and, from the second try on, a number.
_SUFFIX = r" \(([0-9]{1,18})(?:-([0-9]{1,18}))?\)\z"


@dataclass(frozen=True)
class Merge:
    """Users and accounts after a merge, and which user went into which
    (from_id, into_id). `accounts` has `renamed` beside the table's columns."""

    users: DataFrame
    accounts: DataFrame
    merged: DataFrame


def plain_email(email: Column) -> Column:
    """The email without spaces, tabs and line breaks at its ends, A-Z as a-z."""
    return F.translate(F.trim(email, F.lit(" \t\r\n")), _CAPITALS, _CAPITALS.lower())


def merge_users(ledger: Ledger) -> Merge:
    """Merge users whose emails differ only in case and surrounding white space.

    The lowest id of a person stays and takes over the others' accounts. An email
    that is none merges with nobody. Where two accounts of a merged person have the
    same name, the lowest id keeps it and the others get their id added, so names
    stay unique; if such a name is taken too, a number follows the id. Merging the
    result again changes nothing."""
    users, accounts = ledger.users, ledger.accounts
    email = users.select("id", plain_email(F.col("email")).alias("_email")).filter(is_email(F.col("_email")))
    people = email.groupBy("_email").agg(F.min("id").alias("into_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    members = email.join(people, "_email").select(F.col("id").alias("from_id"), "into_id")
    merged = members.filter("from_id <> into_id")

    owned = (accounts.join(members, accounts.user_id == members.from_id, "left")
             .withColumn("user_id", F.coalesce("into_id", "user_id")))
    shared = owned.filter("into_id is not null")
    keepers = shared.groupBy("into_id", "name").agg(F.min("id").alias("_keeper"))
    # Names that already end like the ones given here, by the id they end in.
    tries = F.when(F.regexp_extract("name", _SUFFIX, 2) == "", 1).otherwise(
        F.regexp_extract("name", _SUFFIX, 2).try_cast("bigint"))
    taken = (shared.filter(F.col("name").rlike(_SUFFIX))
             .groupBy("into_id", F.regexp_extract("name", _SUFFIX, 1).try_cast("bigint").alias("id"))
             .agg(F.max(tries).alias("_tries")))
    named = owned.join(keepers, ["into_id", "name"], "left").join(taken, ["into_id", "id"], "left")
    renamed = F.coalesce(F.col("id") != F.col("_keeper"), F.lit(False))
    suffix = F.concat(F.lit(" ("), F.col("id").cast("string"),
                      F.coalesce(F.concat(F.lit("-"), (F.col("_tries") + 1).cast("string")), F.lit("")), F.lit(")"))
    room = F.lit(S.ACCOUNT_NAME_MAX) - F.length(suffix)
    name = F.when(renamed, F.concat(F.substr("name", F.lit(1), room), suffix)).otherwise(F.col("name"))
    return Merge(users.join(merged, users.id == merged.from_id, "left_anti"),
                 named.select("id", "user_id", name.alias("name"), "type", "balance", "created_at",
                              renamed.alias("renamed")),
                 merged)
