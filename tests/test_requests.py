"""Request-log jobs: skew splitting leaves answers unchanged, and ids follow
arrival order."""

import datetime as dt
import json

from tally import schema as S
from tally.ledger import read_ledger
from tally.operators.access import check_access
from tally.operators.ids import assign_ids
from tally.operators.requests import validate_transactions
from tally.sources.requests import parse_request_log


def test_ids_follow_seq_across_buckets(spark):
    rows = spark.createDataFrame([(s,) for s in (5, 1, 9, 40, 41, 7, 100, 3)], "seq long")
    got = [(r.seq, r.id) for r in assign_ids(rows, 1000, bucket=8).orderBy("seq").collect()]
    assert got == [(s, 1001 + i) for i, s in enumerate(sorted((5, 1, 9, 40, 41, 7, 100, 3)))]


def test_ids_beyond_bigint_name_nothing(spark, sf0001):
    """19 digits can be too large for a BIGINT as well as 20."""
    top, over, long = "9223372036854775807", "9999999999999999999", "99999999999999999999"
    body = {"category_id": 1, "type": "expense", "amount": 1, "transaction_date": "2026-10-01"}
    rows = []
    for text in (top, over, long):
        rows += [("GET", f"/transactions/{text}", None), ("GET", f"/transactions?account_id={text}", None),
                 ("POST", "/transactions", json.dumps({**body, "account_id": text})),
                 ("POST", "/transactions", json.dumps({**body, "account_id": int(text)}))]
    log = spark.createDataFrame([(seq, dt.datetime(2026, 10, 1), 1, *row) for seq, row in enumerate(rows)], S.REQUESTS)
    parsed = {r.seq: r.target_id for r in parse_request_log(log).collect()}
    assert (parsed[0], parsed[4], parsed[8]) == (int(top), None, None)
    errors = {r.seq: r.errors for r in validate_transactions(log).collect()}
    assert errors == {2: [], 3: [], **{seq: ["account_id_invalid"] for seq in (6, 7, 10, 11)}}
    assert {r.verdict for r in check_access(read_ledger(spark, sf0001), log).collect()} == {"not_found"}
