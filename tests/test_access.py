"""Access lookups: requests that need no lookup do not meet in one task."""

from pyspark.sql import functions as F

from tally.operators.access import _look_up


def test_requests_without_a_key_are_spread(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        requests = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") < 3, F.col("id")).alias("k"))
        users = spark.range(1, 3).select(F.col("id").alias("_actor"))
        found = _look_up(requests, users, F.col("k"), "_actor").withColumn("task", F.spark_partition_id())
        rows = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.seq, r._actor) for r in rows if r._actor is not None) == [(1, 1), (2, 2)]
    tasks = [r.task for r in rows]
    assert len(rows) == 1000 and max(map(tasks.count, set(tasks))) < 300
