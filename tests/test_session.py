"""Session settings, and lineage copies: a scope removes the copies made inside it,
and only those."""

import os

from pyspark.sql import functions as F

from tally.session import SHUFFLE_PARTITIONS, configure, cut_lineage, lineage_scope


def _path(df):
    return df.inputFiles()[0].replace("file://", "").replace("file:", "").rsplit("/", 1)[0]


def test_lineage_scope_removes_only_its_own_copies(spark):
    outside = cut_lineage(spark.range(5))
    with lineage_scope(spark):
        inside = cut_lineage(spark.range(3))
        inner_path = _path(inside)
        assert inside.count() == 3 and os.path.isdir(inner_path)
    assert not os.path.exists(inner_path)
    assert os.path.isdir(_path(outside)) and outside.count() == 5


def test_shuffles_are_dealt_into_many_partitions(spark):
    configure(spark)
    plan = spark.range(5).groupBy(F.col("id") % 3).count()._jdf.queryExecution().executedPlan().toString()
    assert f", {SHUFFLE_PARTITIONS})" in plan
