"""The raw API request log turned into typed change rows.

Each row is one HTTP request: `seq` (arrival order), `received_at`,
`actor_id` (null when not signed in), `method`, `path` and the raw JSON `body`.
Routing, the path id and the body's members are derived with built-in
functions only, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.body import Body, member_names, parse_object, positive_bigint

ENTITIES = ("transactions", "accounts", "categories", "users", "auth")

PARSED_COLUMNS = ("seq", "received_at", "actor_id", "entity", "action", "target_text",
                  "target_id", "body_ok", "sent")


def routed(requests: DataFrame) -> DataFrame:
    """Requests with route columns, the parsed body and its member names.

    Adds entity, action, target_text, target_id, query (text after '?'),
    obj (the body as a VARIANT object, or null), body_ok and sent. Rows are not
    deduplicated."""
    path = F.col("path")
    route = F.substring_index(path, "?", 1)
    has_query = F.instr(path, "?") > 0
    segs = F.split(F.regexp_replace(route, "^/", ""), "/")
    n = F.size(segs)
    entity = segs.getItem(0)
    second = F.when(n >= 2, segs.getItem(1))
    third = F.when(n >= 3, segs.getItem(2))
    m = F.col("method")
    action = (F.when((m == "POST") & (entity == "auth") & (n == 2) & (second == "register"), "register")
              .when((m == "POST") & (n == 1), "create")
              .when((m == "POST") & (entity == "accounts") & (n == 3) & (third == "recalculate"), "recalculate")
              .when((m == "GET") & (n == 1) & has_query, "search")
              .when((m == "GET") & (n == 1), "list")
              .when((m == "GET") & (n == 2), "read")
              .when((m == "PATCH") & (n == 2), "patch")
              .when((m == "DELETE") & (n == 2), "delete"))
    target_text = F.when((entity != "auth") & (n >= 2), second)
    obj = parse_object(F.col("body"))
    return (requests
            .withColumn("entity", entity)
            .withColumn("action", action)
            .withColumn("target_text", target_text)
            .withColumn("target_id", positive_bigint(F.col("target_text")))
            .withColumn("query", F.when(has_query, F.substring_index(path, "?", -1)))
            .withColumn("obj", obj)
            .withColumn("body_ok", F.col("body").isNull() | F.col("obj").isNotNull())
            .withColumn("sent", F.when(F.col("obj").isNotNull(), member_names(F.col("body")))))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are delivered copies, identical in
    every column, so a plain distinct (a hash aggregate on all columns, with
    map-side partial deduplication) keeps exactly one of each."""
    return requests.distinct()


def parse_request_log(requests: DataFrame) -> DataFrame:
    """Typed change rows, one per distinct seq: seq, received_at, actor_id,
    entity, action, target_text, target_id, body_ok, sent."""
    return routed(distinct_requests(requests)).select(*PARSED_COLUMNS)


def body_of(df: DataFrame) -> Body:
    return Body(F.col("obj"), F.col("sent"))
