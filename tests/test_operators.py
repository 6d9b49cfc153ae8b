"""Linkage and cohort operators on small made-up rows, including NULL and repeated keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import cohort as CO
from cohortlens.operators import link as L


def test_baseline_rule(spark):
    # flags per patient: [1, 2], [2], [2, 2], [1, 1], [NULL]  ->  1, 1, 0, 2, 0 rows kept
    rows = [("p1", 1), ("p1", 2), ("p2", 2), ("p3", 2), ("p3", 2), ("p4", 1), ("p4", 1), ("p5", None)]
    df = spark.createDataFrame(rows, "mrn string, flag int")
    kept = CO.baseline_rows(df, "mrn", "flag").groupBy("mrn").count().collect()
    assert {r["mrn"]: r["count"] for r in kept} == {"p1": 1, "p2": 1, "p4": 2}


def test_baseline_rule_null_group(spark):
    # every NULL record number is one group: two NULL rows flagged 2 keep nothing, one keeps one
    two = spark.createDataFrame([(None, 2), (None, 2)], "mrn string, flag int")
    one = spark.createDataFrame([(None, 2), ("x", 1)], "mrn string, flag int")
    assert CO.baseline_rows(two, "mrn", "flag").count() == 0
    assert CO.baseline_rows(one, "mrn", "flag").count() == 2


def test_exclude_ids_keeps_missing(spark):
    df = spark.createDataFrame([("s1",), ("s2",), ("s3",), (None,)], "id string")
    ids = spark.createDataFrame([("s2",), ("s1",), ("s1",)], "v string")
    got = sorted([r[0] for r in L.exclude_ids(df, "id", ids, "v").collect()], key=str)
    assert sorted(map(str, got)) == ["None", "s3"]


def test_routed_link(spark):
    left = spark.createDataFrame(
        [(1, "B", "S1", "bc-left"), (2, "A", "S9", "bc1"), (3, "C", "S9", "bc1"), (4, "D", "S1", "bc1"), (5, None, "S1", "bc1")],
        "id int, batch string, study string, barcode string",
    )
    right = spark.createDataFrame(
        [("B", "S1", "bc-other", "call-b"), ("A", "S1", "bc1", "call-a"), ("C", "S1", "bc1", "call-c")],
        "r_batch string, r_study string, r_barcode string, call string",
    )
    routes = {
        "A": [("batch", "r_batch"), ("barcode", "r_barcode")],
        "B": [("batch", "r_batch"), ("study", "r_study")],
        "C": [("batch", "r_batch"), ("barcode", "r_barcode"), ("study", "r_study")],
    }
    out = {r["id"]: (r["barcode"], r["call"]) for r in L.routed_link(left, right, "batch", routes, ["call"]).collect()}
    assert out == {1: ("bc-left", "call-b"), 2: ("bc1", "call-a"), 3: ("bc1", None)}


def test_outer_merge_keeps_every_source(spark):
    a = spark.createDataFrame([("p1", "Ever")], "pid string, reg string")
    b = spark.createDataFrame([("p1", "m1"), ("p1", "m2")], "pid string, mrn string")
    c = spark.createDataFrame([("p2", "Never")], "pid string, q string")
    rows = L.full_outer_merge([a, b, c], "pid").collect()
    assert sorted((r["pid"], r["mrn"], r["q"]) for r in rows) == [("p1", "m1", None), ("p1", "m2", None), ("p2", None, "Never")]


def test_first_value_per_key(spark):
    df = spark.createDataFrame([("p", "Never smoker"), ("p", "Former smoker"), ("p", None)], "pid string, s string")
    assert L.first_value_per_key(df, "pid", "s", "first").first()["first"] == "Former smoker"


def test_zscores(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = [r["z"] for r in CO.zscores(df, {"x": "z"}).collect()]
    assert got == [-1.0, 0.0, 1.0, None]


def test_rows_without_a_key_spread_over_tasks(spark):
    left = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, null, cast(id % 5000 as string)) as key")
    right = spark.range(5000).selectExpr("cast(id as string) as other", "id as found")
    joined = left.hint("merge").join(right, L.spread_missing("key", "id") == right["other"], "left")
    assert joined.selectExpr("count(*)", "count(found)").first()[:] == (20_000, left.where("key is not null").count())
    sizes = sorted(r["count"] for r in joined.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect())
    assert sizes[-1] <= 3 * sizes[len(sizes) // 2]


ONE_ROUTE = {"B": [("batch", "r_batch"), ("study", "r_study")]}


def rows_without_study(spark):
    left = spark.range(200).select("id", F.lit("B").alias("batch"), F.when(F.col("id") < 5, F.lit("s")).alias("study"))
    right = spark.range(40).select(
        F.lit("B").alias("r_batch"), F.when(F.col("id") < 2, F.lit("s")).alias("r_study"), F.concat(F.lit("m"), F.col("id") % 30).alias("mrn")
    )
    return left, right


def test_rows_without_a_link_key_are_spread(spark):
    left, right = rows_without_study(spark)
    linked = L.routed_link(left.hint("merge"), right, "batch", ONE_ROUTE, ["mrn"], spread_by="id")
    assert linked.count() == 5 * 2 + 195 * 38
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        largest = linked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert largest < 195 * 38 / 2  # in one part they all shared a task


def test_linked_rows_are_counted_without_pairing(spark):
    left, right = rows_without_study(spark)
    left = left.unionByName(spark.createDataFrame([(900, "B", "alone")], left.schema))
    counted = L.rows_per_linked_key(left, right, "batch", ONE_ROUTE, "mrn")
    linked = L.routed_link(left, right, "batch", ONE_ROUTE, ["mrn"]).groupBy("mrn").count()
    assert {tuple(r) for r in counted.collect()} == {tuple(r) for r in linked.collect()}


def test_baseline_rule_with_known_group_sizes(spark):
    rows = [("p1", 1, 2), ("p1", 2, 2), ("p2", 2, 1), (None, 2, 1), ("p3", None, 1)]
    df = spark.createDataFrame(rows, "mrn string, flag int, n int")
    kept = CO.baseline_rows(df, "mrn", "flag", "n").collect()
    assert sorted((str(r["mrn"]), r["flag"]) for r in kept) == [("None", 2), ("p1", 1), ("p2", 2)]


def test_pairs_without_a_key_keep_all_cores_busy(spark):
    left = spark.range(2000).selectExpr("id", "'B' as batch", "cast(null as string) as study")
    right = spark.range(3).selectExpr("id as call", "'B' as call_batch", "cast(null as string) as call_study")
    linked = L.routed_link(left, right, "batch", {"B": [("batch", "call_batch"), ("study", "call_study")]}, ["call"], spread_by="id")
    tasks = linked.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 6000
    assert len(tasks) > 2 * spark.sparkContext.defaultParallelism
