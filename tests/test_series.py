"""The full daily series, its monthly cards and the leaderboards against
brute-force pandas versions over the same enriched orders (sf0.01)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from mercato.operators import measures
from mercato.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    return Warehouse(spark, sf001)


@pytest.fixture(scope="module")
def series(warehouse):
    return warehouse.time_series.toPandas().sort_values("date").reset_index(drop=True)


@pytest.fixture(scope="module")
def daily_brute(warehouse):
    orders = warehouse.enriched_orders.select("order_date", "total_price").toPandas()
    orders["total_price"] = orders["total_price"].astype(float)
    per_day = orders.groupby("order_date").agg(orders=("total_price", "size"), revenue=("total_price", "sum"))
    days = pd.date_range(orders["order_date"].min(), orders["order_date"].max(), freq="D").date
    out = pd.DataFrame({"date": days}).merge(per_day, left_on="date", right_index=True, how="left").fillna(0)
    return out.reset_index(drop=True)


def test_days_and_totals(series, daily_brute):
    assert list(series["date"]) == list(daily_brute["date"])
    assert np.allclose(series["total_revenue"].astype(float), daily_brute["revenue"])
    assert (series["total_orders"].to_numpy() == daily_brute["orders"].to_numpy()).all()


@pytest.mark.parametrize("n", [7, 28, 90, 365])
def test_moving_averages(series, daily_brute, n):
    want = daily_brute["revenue"].rolling(n, min_periods=1).mean()
    assert np.allclose(series[f"rolling_avg_revenue_{n}d"], want)
    want_orders = daily_brute["orders"].rolling(n, min_periods=1).mean()
    assert np.allclose(series[f"rolling_avg_orders_{n}d"], want_orders)


def test_running_totals(series, daily_brute):
    d = daily_brute.copy()
    dates = pd.to_datetime(d["date"])
    d["iso_year"], d["iso_week"] = dates.dt.isocalendar().year.values, dates.dt.isocalendar().week.values
    checks = {
        "cumulative_revenue": d["revenue"].cumsum(),
        "ytd_revenue": d.groupby(dates.dt.year)["revenue"].cumsum(),
        "qtd_revenue": d.groupby([dates.dt.year, dates.dt.quarter])["revenue"].cumsum(),
        "mtd_revenue": d.groupby([dates.dt.year, dates.dt.month])["revenue"].cumsum(),
        "wtd_revenue": d.groupby([d["iso_year"], d["iso_week"]])["revenue"].cumsum(),
    }
    for col, want in checks.items():
        assert np.allclose(series[col].astype(float), want), col


def test_prior_periods_and_growth(series, daily_brute):
    rev = dict(zip(daily_brute["date"], daily_brute["revenue"]))
    for i in range(0, len(series), 17):
        day = series.loc[i, "date"]
        prior = (pd.Timestamp(day) - pd.DateOffset(years=1)).date()
        want = rev.get(prior)
        got = series.loc[i, "revenue_prev_year"]
        assert (want is None and pd.isna(got)) or abs(float(got) - want) < 1e-9
        if want:
            growth = round(100.0 * (rev[day] - want) / want, 2)
            assert abs(series.loc[i, "revenue_growth_yoy_pct"] - growth) < 1e-9


def test_time_series_kpis_months(warehouse, daily_brute):
    got = measures.time_series_kpis(warehouse.time_series).toPandas().set_index("month")
    d = daily_brute.copy()
    d["month"] = pd.to_datetime(d["date"]).dt.to_period("M").dt.to_timestamp().dt.date
    want = d.groupby("month")["revenue"].sum()
    assert set(got.index) == set(want.index)
    for m, v in want.items():
        assert abs(float(got.loc[m, "revenue"]) - v) < 1e-6
    months = sorted(want.index)
    for prev, cur in zip(months, months[1:]):
        if want[prev]:
            assert abs(got.loc[cur, "revenue_mom"] - (want[cur] - want[prev]) / want[prev]) < 1e-9


def test_leaderboards(warehouse):
    boards = measures.leaderboards(
        warehouse.buyers, warehouse.churn, warehouse.category_performance, warehouse.market_basket,
        warehouse.geo_performance, 5,
    ).toPandas()
    buyers = warehouse.buyers.select("customer_unique_id", "total_revenue").toPandas()
    buyers["total_revenue"] = buyers["total_revenue"].astype(float)
    top = buyers.sort_values(["total_revenue", "customer_unique_id"], ascending=[False, True]).head(5)
    got = boards[boards.board == "customers_by_revenue"].sort_values("rank")
    assert list(got["item"]) == list(top["customer_unique_id"]) and list(got["rank"]) == [1, 2, 3, 4, 5]
    states = warehouse.geo_performance.select("state", "total_revenue").toPandas()
    states["total_revenue"] = states["total_revenue"].astype(float)
    by_state = states.groupby("state")["total_revenue"].sum().reset_index()
    want_states = by_state.sort_values(["total_revenue", "state"], ascending=[False, True]).head(5)["state"]
    assert list(boards[boards.board == "states_by_revenue"].sort_values("rank")["item"]) == list(want_states)


def test_executive_summary(warehouse):
    got = measures.executive_summary(warehouse.facts_with_buyer, warehouse.category_performance).toPandas()
    got = got.set_index("year_month")
    facts = warehouse.facts_with_buyer.select("order_date", "customer_unique_id", "total_payment_value").toPandas()
    facts["ym"] = pd.to_datetime(facts["order_date"]).dt.strftime("%Y-%m")
    facts["pay"] = facts["total_payment_value"].astype(float)
    per = facts.groupby("ym").agg(orders=("pay", "size"), revenue=("pay", "sum"),
                                  customers=("customer_unique_id", "nunique"))
    items = warehouse.enriched_items.select("order_date", "product_category_english", "price",
                                            "freight_value").toPandas().dropna(subset=["product_category_english"])
    items["ym"] = pd.to_datetime(items["order_date"]).dt.strftime("%Y-%m")
    items["v"] = items["price"].astype(float) + items["freight_value"].astype(float)
    cat = items.groupby(["ym", "product_category_english"])["v"].sum().reset_index()
    for ym, row in per.iterrows():
        g = got.loc[ym]
        assert g["orders"] == row["orders"] and g["customers"] == row["customers"]
        assert abs(float(g["revenue"]) - row["revenue"]) < 1e-6
        month = cat[cat.ym == ym].sort_values(["v", "product_category_english"], ascending=[False, True])
        if len(month):
            assert g["top_category"] == month.iloc[0]["product_category_english"]


def test_category_heatmap(warehouse):
    from mercato.operators import marketing

    got = measures.category_heatmap(marketing.category_basket(warehouse.enriched_items),
                                    warehouse.enriched_items).toPandas()
    items = warehouse.enriched_items.select("order_id", "product_category_english").toPandas()
    items = items.dropna().drop_duplicates()
    per_order = items.groupby("order_id")["product_category_english"].apply(set)
    counts, totals = {}, items.groupby("product_category_english")["order_id"].nunique()
    for cats in per_order:
        for a in cats:
            for b in cats:
                if a != b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    assert len(got) == len(counts)
    for r in got.itertuples():
        assert counts[(r.row_category, r.column_category)] == r.co_orders
        share = Decimal(100 * r.co_orders) / Decimal(int(totals[r.row_category]))
        assert r.share_of_row_pct == float(share.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
