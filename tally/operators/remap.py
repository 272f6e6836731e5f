"""Renumbering a parent table and carrying the new ids to its children."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.ledger import Ledger

# Parent table -> (ledger field, [(child ledger field, foreign key column)]).
_CHILDREN = {
    "users": ("users", [("accounts", "user_id")]),
    "accounts": ("accounts", [("transactions", "account_id")]),
    "categories": ("categories", [("transactions", "category_id")]),
}


class IdCollision(ValueError):
    """A mapping would give two rows the same id."""


def mapping_collisions(parents: DataFrame, mapping: DataFrame) -> DataFrame:
    """new_id values that two old ids share, or that an unmapped parent keeps."""
    twice = (mapping.groupBy("new_id").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select("new_id"))
    unmapped = parents.select(F.col("id").alias("_pid")).join(
        mapping.select(F.col("old_id").alias("_pid")), "_pid", "left_anti")
    taken = mapping.join(unmapped, mapping.new_id == unmapped._pid, "inner").select("new_id")
    return twice.unionByName(taken).distinct()


def remap_ids(ledger: Ledger, entity: str, mapping: DataFrame, check: bool = True) -> Ledger:
    """Replace parent ids by `mapping` (old_id, new_id) and carry them to the
    children's foreign keys; unmapped ids stay. With `check`, a collision
    raises `IdCollision` before anything is built (one bounded lookup)."""
    field, children = _CHILDREN[entity]
    parents = getattr(ledger, field)
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new")).distinct()
    if check:
        bad = mapping_collisions(parents, mapping).limit(5).collect()
        if bad:
            raise IdCollision(f"{entity}: new ids collide: {[r['new_id'] for r in bad]}")
    cols = parents.columns
    new_parents = (parents.join(m, parents.id == m._old, "left")
                   .select(*[F.coalesce("_new", "id").alias("id") if c == "id" else F.col(c) for c in cols]))
    changed = {field: new_parents}
    for child_field, fk in children:
        child = getattr(ledger, child_field)
        ccols = child.columns
        changed[child_field] = (child.join(m, child[fk] == m._old, "left")
                                .select(*[F.coalesce("_new", fk).alias(fk) if c == fk else child[c]
                                          for c in ccols]))
    return ledger.replace(**changed)
