"""People who registered twice are merged, and their account names stay unique."""

import datetime as dt
from decimal import Decimal as D

from tally.operators.people import merge_users
from tests.conftest import small_ledger

T0 = dt.datetime(2026, 1, 1, 9, 0)


def test_merge_keeps_names_unique_and_settles(spark):
    # Made-up people: 1, 4 and 6 are one; 2 and 3 have no email at all.
    emails = {1: "ann@example.com", 2: "nobody", 3: "Nobody", 4: " Ann@Example.com\t", 5: "bo@example.com",
              6: "ANN@EXAMPLE.COM\n", 7: "Änn@example.com", 8: "änn@example.com"}
    long = "n" * 100
    accounts = [(10, 4, "Daily"), (11, 1, "Daily"), (12, 6, "Daily"), (13, 1, "Daily (11)"), (14, 1, "Daily (12)"),
                (15, 1, long), (16, 6, long), (17, 5, "Same"), (18, 5, "Same"), (19, 99, "Daily"), (20, 2, "Daily"),
                (21, 3, "Daily"), (22, 7, "Daily"), (23, 8, "Daily"), (24, 6, "daily"), (25, 4, None), (26, 6, None)]
    ledger = small_ledger(spark, users=[(i, "N", e, "x", "user", T0) for i, e in emails.items()],
                          accounts=[(i, u, n, "bank", D("1.00"), T0) for i, u, n in accounts])
    merge = merge_users(ledger)
    assert {(r.from_id, r.into_id) for r in merge.merged.collect()} == {(4, 1), (6, 1)}
    assert {r.id for r in merge.users.collect()} == {1, 2, 3, 5, 7, 8}
    rows = {r.id: r for r in merge.accounts.collect()}
    assert {i: r.user_id for i, r in rows.items()} == {i: 1 if u in (4, 6) else u for i, u, _ in accounts}
    assert {i for i, r in rows.items() if r.renamed} == {11, 12, 16}
    assert all(r.name == n for i, _, n in accounts if not (r := rows[i]).renamed)
    names = [r.name for r in rows.values() if r.user_id == 1 and r.name is not None]
    assert len(names) == len(set(names)) and all(1 <= len(n) <= 100 for n in names)
    again = merge_users(ledger.replace(users=merge.users, accounts=merge.accounts.drop("renamed")))
    assert again.merged.count() == 0 and again.accounts.filter("renamed").count() == 0
