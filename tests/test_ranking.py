"""Distributed ranks equal Spark's single-partition windows, also on tied,
skewed and NULL-bearing input and with many key ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.functions.ranking import (
    asc, desc, global_rank, percent_rank_distributed, rank_within, with_ntile,
)


def _skewed_rows(n=500, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows share one value (a hot key); a few values are NULL.
        if i % 3 == 0:
            v = 7
        elif i % 37 == 0:
            v = None
        else:
            v = rng.randint(0, 40)
        out.append((f"id{i:05d}", v, rng.choice(["a", "b", None]), float(rng.randint(0, 9))))
    return out


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_skewed_rows(), "id string, v int, g string, x double")


@pytest.mark.parametrize("ranges", [1, 14])
@pytest.mark.parametrize("descending", [False, True])
def test_ntile_matches_native(spark, skewed, ranges, descending):
    key = desc("v") if descending else asc("v")
    order = F.col("v").desc() if descending else F.col("v").asc()
    got = with_ntile(skewed, [key, asc("id")], 5, "b", ranges=ranges)
    want = skewed.withColumn("b", F.ntile(5).over(Window.orderBy(order, F.col("id"))))
    assert sorted(got.select("id", "b").collect()) == sorted(want.select("id", "b").collect())


@pytest.mark.parametrize("n", [1, 2, 3, 9, 10, 11, 23])
def test_ntile_small_counts(spark, n):
    df = spark.createDataFrame([(f"{i:03d}", i % 2) for i in range(n)], "id string, v int")
    got = with_ntile(df, [asc("v"), asc("id")], 10, "b", ranges=6)
    want = df.withColumn("b", F.ntile(10).over(Window.orderBy("v", "id")))
    assert sorted(got.select("id", "b").collect()) == sorted(want.select("id", "b").collect())


def test_running_sum_and_total(spark, skewed):
    got = global_rank(
        skewed, [desc("x"), asc("id")], "r", "n", running_sum="x", running_sum_col="cum", ranges=10
    )
    w = Window.orderBy(F.col("x").desc(), "id")
    want = skewed.select(
        "id", F.row_number().over(w).alias("r"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    got_rows = {r.id: (r.r, r.cum, r.n, r.cum_total) for r in got.collect()}
    total = sum(x for *_, x in _skewed_rows())
    for r in want.collect():
        rank, cum, n, cum_total = got_rows[r.id]
        assert rank == r.r and abs(cum - r.cum) < 1e-9 and n == 500 and abs(cum_total - total) < 1e-9


def test_rank_within_groups_keeps_null_group(spark, skewed):
    got = rank_within(skewed, "g", [desc("x"), asc("id")], "rk", ranges=13)
    want = skewed.withColumn("rk", F.row_number().over(Window.partitionBy("g").orderBy(F.col("x").desc(), "id")))
    assert sorted(got.select("id", "rk").collect()) == sorted(want.select("id", "rk").collect())


@pytest.mark.parametrize("descending", [False, True])
def test_percent_rank_matches_native(spark, skewed, descending):
    got = percent_rank_distributed(skewed, "v", "id", "pr", descending=descending)
    value = F.col("v").cast("double")
    ordered = (F.coalesce(-value, F.lit(float("-inf"))) if descending else F.coalesce(value, F.lit(float("-inf"))))
    want = skewed.withColumn("pr", F.percent_rank().over(Window.orderBy(ordered)))
    g = {r.id: r.pr for r in got.collect()}
    for r in want.collect():
        assert abs(g[r.id] - r.pr) < 1e-12



@pytest.mark.parametrize("ranges", [1, 9])
def test_several_ntiles_share_one_stored_input(spark, skewed, ranges):
    from mercato.functions.ranking import with_ntiles

    got = with_ntiles(skewed, "id", [("a", desc("v")), ("b", asc("x")), ("c", asc("v"))], 5, ranges)
    want = skewed.select(
        "id",
        F.ntile(5).over(Window.orderBy(F.col("v").desc(), "id")).alias("a"),
        F.ntile(5).over(Window.orderBy(F.col("x").asc(), "id")).alias("b"),
        F.ntile(5).over(Window.orderBy(F.col("v").asc(), "id")).alias("c"),
    )
    assert sorted(got.select("id", "a", "b", "c").collect()) == sorted(want.collect())


def test_ranked_rows_are_shuffled_once(spark):
    rows = [(i, i * 7 % 10) for i in range(40)]
    ranked = global_rank(spark.createDataFrame(rows, "id int, v int"), [asc("v"), asc("id")], "place", None, ranges=4)
    # The rows were brought into order before they were stored.
    assert "Window [row_number" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert {r.id: r.place for r in ranked.collect()} == {
        i: place for place, (_, i) in enumerate(sorted((v, i) for i, v in rows), 1)
    }
