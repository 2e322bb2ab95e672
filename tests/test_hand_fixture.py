"""Small hand-made tables covering boundaries, nulls, repeats and ties.
All rows are made up for the tests."""

import datetime as dt

import pytest

from martlens.operators import cleaning, features, ml, reports, rfm
from martlens.sources.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS

AS_OF = dt.datetime(2025, 1, 31)


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(
        [
            ("c1", "Nguyễn Văn An", " A@X.test ", "+84 90-123-4567", 24, "Male", "Hà Nội", dt.date(2024, 1, 5), "Books"),
            ("c2", "Trần Thị Bình", "b@x.test", "(090) 123.4567", 25, "Female", "Huế", dt.date(2024, 2, 5), "Books"),
            ("c3", "Lê Cường", "c@x.test", None, 55, "Nữ", "Huế", dt.date(2024, 3, 5), "Books"),
            ("c4", None, None, "0901234567", None, None, None, None, None),
            ("c2", "Trần Thị Bình", "b@x.test", "(090) 123.4567", 25, "Female", "Huế", dt.date(2024, 2, 5), "Books"),
            (None, "ghost", None, None, 30, None, None, None, None),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            ("p1", " Cam ", " Electronics ", " Acme ", 100_000, "d", 4.0, 1, 1.0, "1x1x1 cm"),
            ("p2", "Phone", "electronics", None, 120_000, "d", 4.0, 1, 1.0, "1x1x1 cm"),
            ("p3", "Tab", "ELECTRONICS", "Acme", 200_000, "d", float("nan"), 1, 1.0, "N/A"),
            ("p4", "Novel", "Books", "Ink", 99_999, "d", 4.0, 1, 1.0, "1x1x1 cm"),
            ("p5", "Ring", "Jewelry", "Lux", 1_000_000, "d", 4.0, 1, 1.0, "1x1x1 cm"),
        ],
        PRODUCTS,
    )

    def tx(t, c, p, cat, q, price, ts):
        return (t, c, p, cat, q, price, None, ts, "Cash", 0, 0, ts)

    transactions = spark.createDataFrame(
        [
            tx("t1", "c1", "p1", "Electronics", 1, 100_000, dt.datetime(2025, 1, 1, 23)),
            tx("t1", "c1", "p2", "electronics", 2, 120_000, dt.datetime(2025, 1, 1, 23)),
            tx("t2", "c1", "p1", "Electronics", 1, 100_000, dt.datetime(2025, 1, 2, 1)),
            tx("t3", "c2", "p2", "electronics", 1, 120_000, dt.datetime(2025, 1, 30, 6)),
            tx("t3", "c2", "p1", "Electronics", 3, 100_000, dt.datetime(2025, 1, 30, 6)),
            tx("t4", "c3", "p4", "Books", 1, 99_999, dt.datetime(2023, 12, 1, 12)),
            tx("t5", "c2", "p3", "ELECTRONICS", 0, 200_000, dt.datetime(2025, 1, 15, 18)),
            tx("t6", None, "p3", "ELECTRONICS", 1, 200_000, dt.datetime(2025, 1, 15, 18)),
        ],
        TRANSACTIONS,
    )
    return customers, products, transactions


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_clean_customers(tables):
    customers, _, _ = tables
    out = by_id(cleaning.clean_customers(customers))
    assert sorted(out) == ["c1", "c2", "c3", "c4"]
    assert [out[c]["age_group"] for c in ("c1", "c2", "c3", "c4")] == ["18-24", "25-34", "55+", "55+"]
    assert out["c1"]["email"] == "a@x.test"
    assert out["c1"]["phone"] == "84901234567"


def test_clean_products(tables):
    _, products, _ = tables
    out = by_id(cleaning.clean_products(products), "product_id")
    assert [out[p]["price_range"] for p in ("p1", "p2", "p3", "p4", "p5")] == ["Mid-range"] * 3 + ["Budget", "Luxury"]
    assert out["p2"]["brand"] == "Unknown"
    assert {out[p]["category"] for p in ("p1", "p2", "p3")} == {"electronics"}


def test_clean_lines_and_median(tables):
    _, _, transactions = tables
    lines = cleaning.valid_lines(transactions)
    assert lines.count() == 6
    kpi = reports.revenue_kpis(lines).first()
    assert kpi["total_revenue"] == 959_999
    assert kpi["median_line_value"] == 110_000
    rejects = cleaning.transaction_rejects(transactions)
    assert sorted(r["reason"] for r in rejects.collect()) == ["bad_quantity", "missing_customer_id"]


def test_customer_features_and_segments(tables):
    customers, _, transactions = tables
    feats = features.customer_features(cleaning.clean_customers(customers), cleaning.valid_lines(transactions), AS_OF)
    out = by_id(feats)
    assert [out[c]["recency_days"] for c in ("c1", "c2", "c3", "c4")] == [29, 1, 427, None]
    assert [out[c]["total_spent"] for c in ("c1", "c2", "c3", "c4")] == [440_000, 420_000, 99_999, 0]
    assert out["c1"]["customer_lifetime_days"] == 1
    segs = by_id(features.customer_rule_segments(feats))
    assert [segs[c]["customer_segment"] for c in ("c1", "c2", "c3", "c4")] == [
        "Loyal Customers",
        "New Customers",
        "Hibernating",
        "Lost Customers",
    ]
    behaviour = by_id(features.customer_behavior(cleaning.valid_lines(transactions)))
    assert behaviour["c1"]["lifetime_days"] == 0


def test_rfm_recency(tables):
    _, _, transactions = tables
    metrics = by_id(rfm.rfm_metrics(cleaning.valid_lines(transactions)))
    assert [metrics[c]["Recency"] for c in ("c1", "c2", "c3")] == [29, 1, 426]


def test_interaction_ratings(tables):
    _, _, transactions = tables
    rows = {(r["customer_id"], r["product_id"]): r["rating"] for r in ml.interaction_ratings(cleaning.valid_lines(transactions)).collect()}
    assert rows[("c1", "p1")] == pytest.approx(4.1667, abs=1e-4)
    assert rows[("c1", "p2")] == pytest.approx(3.25, abs=1e-4)
    assert rows[("c2", "p1")] == pytest.approx(3.75, abs=1e-4)
    assert rows[("c2", "p2")] == pytest.approx(2.25, abs=1e-4)
    assert rows[("c3", "p4")] == pytest.approx(2.0833, abs=1e-4)


def test_name_handles(spark):
    df = spark.createDataFrame(
        [("a", "  Nguyễn   Văn Đức "), ("b", "An"), ("c", "   "), ("d", None)], "customer_id string, name string"
    )
    out = {r["customer_id"]: r["handle"] for r in cleaning.name_handles(df).collect()}
    assert out == {"a": "dứcnv", "b": "an", "c": None, "d": None}
