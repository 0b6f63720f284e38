"""Results do not depend on the session time zone: the tables hold zone-less
times, and durations and orderings are computed from their fields."""

from __future__ import annotations

import pytest

from mercato.plans import changes, sales, staging, star
from tests.compare import assert_same_rows, rows

QUERIES = {
    "order_funnel": sales.order_funnel,
    "clean_reviews": staging.clean_reviews,
    "order_facts": star.order_facts,
    "calendar_dimension": star.calendar_dimension,
    "order_status_history": changes.order_status_history,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_rows_under_a_daylight_saving_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(QUERIES[name](spark, sf001).collect())
        # Daylight saving in this zone began at midnight on some dates, a
        # moment that does not exist in local time there.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = rows(QUERIES[name](spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(local, utc, name)
