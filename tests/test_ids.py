"""Short ids stand for exactly one text each."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.functions.ids import full_id, short_id
from mercato.operators import quality

HEX = "00ab" * 8


def test_short_ids_keep_every_text_apart(spark):
    # Made-up ids: almost hexadecimal ones, and a text with the bytes of a short id.
    texts = [HEX, HEX.upper(), HEX[:-1], HEX[:-1] + "g", HEX[:-1] + "\n", HEX + "\n", "", " ", "0123456789abcdef", "é" * 8, "a\0", "a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", short_id("t").alias("s"))
    found = rows.select("t", "s", full_id("s").alias("back"), F.length("s").alias("n")).collect()
    assert all(r.back == r.t for r in found)
    assert len({None if r.s is None else bytes(r.s) for r in found}) == len(texts)
    assert {r.t for r in found if r.n == 16} == {HEX}


def test_key_tests_shuffle_short_ids(spark):
    keys = spark.createDataFrame([(HEX, 1), (HEX, 1), ("other", 2)], "id string, part int")
    repeated = quality.check_unique(keys, "id", "part")
    assert [tuple(r) for r in repeated.collect()] == [(HEX, 1, 2)]
    plan = repeated._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan[plan.index("Aggregate"):]
