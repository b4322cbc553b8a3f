"""Tests for models and approximations: holdout accuracy, exact results where possible, and edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import order, product
from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows
from tillhouse import models, reports
from tillhouse.models.recommendations import TASTE_PRIOR

WITHOUT_SQL = [
    models.forecast_channel_revenue,
    models.predict_order_loss,
    models.predict_customer_return,
    models.cluster_customers,
    models.recommend_products,
    models.fill_product_categories,
    reports.approx_customer_reach,
    reports.approx_order_value_quantiles,
    reports.audit_sample_orders,
]

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id FROM sold_lines
    WHERE customer_id IS NOT NULL AND listed_product_id IS NOT NULL AND order_date {} DATE '2025-04-01'
"""


@pytest.fixture
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (labels == 0).sum()
    )


def test_forecast_beats_historical_mean_baseline(spark, large):
    forecasts = (
        models.forecast_channel_revenue(spark, large)
        .toPandas()
        .astype({"actual": float})
    )
    baseline_sql = """
        SELECT channel, sum(revenue)::DOUBLE / 519 FROM channel_revenue
        WHERE order_date BETWEEN '2024-01-01' AND '2025-06-02' GROUP BY channel
    """
    assert (forecasts.groupby("channel_id").size() == 28).all()
    assert np.allclose(
        forecasts.baseline,
        forecasts.channel_id.map(dict(fetch_sql_rows(large, baseline_sql))),
    )
    assert (forecasts.forecast >= 0).all()
    assert (forecasts.forecast - forecasts.actual).abs().sum() <= 0.95 * (
        forecasts.baseline - forecasts.actual
    ).abs().sum()


def test_order_loss_model_meets_auc_threshold_and_is_calibrated(spark, small):
    orders = models.predict_order_loss(spark, small).toPandas()
    assert [(len(orders),)] == fetch_sql_rows(
        small, "SELECT count(*) FROM dated_orders WHERE order_date >= '2025-04-01'"
    )
    assert orders.risk.between(0, 1).all()
    labeled = orders.dropna()
    assert area_under_curve(labeled.lost, labeled.risk) >= 0.70
    assert abs(labeled.risk.mean() - labeled.lost.mean()) <= 0.04


def test_customer_return_model_meets_auc_threshold_and_is_calibrated(spark, small):
    result = models.predict_customer_return(spark, small)
    expected_sql = """
        SELECT customer_id, count(*) FILTER (past), max(order_date) FILTER (past),
            bool_or(order_date BETWEEN '2025-04-01' AND '2025-06-30')::INT
        FROM (SELECT *, order_date < '2025-04-01' AS past FROM dated_orders WHERE customer_id IS NOT NULL)
        GROUP BY customer_id HAVING bool_or(past)
    """
    assert collect_sorted_rows(result.drop("chance")) == sort_rows(
        fetch_sql_rows(small, expected_sql)
    )
    customers = result.toPandas()
    assert area_under_curve(customers.came_back, customers.chance) >= 0.80
    assert abs(customers.chance.mean() - customers.came_back.mean()) <= 0.10


def test_clusters_are_compact_and_independent_of_partitioning(spark, small, configure):
    result = models.cluster_customers(spark, small)
    customers = result.toPandas()
    features = np.log1p(
        customers[["recency_days", "orders", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(customers.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(customers.cluster_id) == set(range(6))
    assert inertia <= 0.30 * (features**2).to_numpy().sum()

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert collect_sorted_rows(
        models.cluster_customers(spark, small)
    ) == collect_sorted_rows(result)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, source_dir):
    orders = [
        order(f"O{n}", customer_id=f"C{n}", final_amount=amount)
        for n, amount in enumerate([5, 5, 900])
    ]
    clusters = models.cluster_customers(spark, source_dir(retail_orders=orders))
    assert collect_sorted_rows(clusters, "customer_id", "cluster_id") == [
        ("C0", 0),
        ("C1", 0),
        ("C2", 1),
    ]


def test_recommendations_beat_best_seller_baseline(spark, large):
    train, holdout = (
        set(fetch_sql_rows(large, PURCHASES_SQL.format(op))) for op in ("<", ">=")
    )
    buyer_counts = Counter(product_id for _, product_id in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline_hits = 0
    for customer in {customer for customer, _ in train}:
        candidates = (
            product_id
            for product_id in best_sellers
            if (customer, product_id) not in train
        )
        baseline_hits += sum((customer, next(candidates)) in holdout for _ in range(10))
    recommended = set(
        collect_sorted_rows(
            models.recommend_products(spark, large), "customer_id", "product_id"
        )
    )
    assert not recommended & train
    assert len(recommended & holdout) > baseline_hits


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    categories = dict(
        fetch_sql_rows(
            awkward_dir,
            "SELECT product_id, coalesce(lower(trim(category)), '') FROM products",
        )
    )
    purchases = fetch_sql_rows(awkward_dir, PURCHASES_SQL.format("<"))
    buyer_counts = Counter(p for _, p in purchases)
    category_totals = Counter(categories[p] for _, p in purchases)
    actual_scores = defaultdict(list)
    for customer, _, _, score in collect_sorted_rows(
        models.recommend_products(spark, awkward_dir, places=2)
    ):
        actual_scores[customer].append(score)

    for customer in {customer for customer, _ in purchases}:
        purchased = {p for buyer, p in purchases if buyer == customer}
        category_counts = Counter(categories[p] for p in purchased)
        weights = {
            c: category_counts[c] / max(category_totals[c], 1)
            + TASTE_PRIOR / len(purchases)
            for c in categories.values()
        }
        scores = [
            buyer_counts[p] * weights[categories[p]] / (len(purchased) + TASTE_PRIOR)
            for p in categories.keys() - purchased
        ]
        assert actual_scores[customer] == pytest.approx(
            sorted(scores, reverse=True)[:2]
        )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.70), ("sf0.1", 0.85)])
def test_category_predictions_meet_holdout_accuracy_threshold(
    spark, data_dir, scale, accuracy
):
    products = models.fill_product_categories(spark, str(data_dir / scale)).toPandas()
    assert products.predicted_category.notna().all()
    labeled = products.dropna()
    assert labeled.product_id.str.endswith(("0", "5")).all()
    assert (labeled.known_category == labeled.predicted_category).mean() >= accuracy


def test_product_without_features_gets_most_frequent_training_category(
    spark, source_dir
):
    train_products = [
        product("P1"),
        product("P2", category=" TOYS"),
        product("P3", category="Garden"),
    ]
    test_products = [
        product("P5", name=None, category="Secret"),
        product("P6", name="???", category=" "),
    ]
    predictions = models.fill_product_categories(
        spark, source_dir(products=train_products + test_products)
    )
    assert collect_sorted_rows(predictions) == [
        ("P5", "secret", "toys"),
        ("P6", None, "toys"),
    ]


@pytest.mark.parametrize(
    ("model", "first_day", "columns"),
    [
        (
            models.forecast_channel_revenue,
            date(2025, 6, 3),
            ("channel_id", "full_date", "forecast"),
        ),
        (models.predict_order_loss, date(2025, 4, 1), ("order_id", "risk")),
        (models.predict_customer_return, date(2025, 4, 1), ("customer_id", "chance")),
    ],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, source_dir, awkward_dir, model, first_day, columns
):
    tables = generate_edge_case_tables()
    outcome_overrides = {
        "status": "returned",
        "customer_id": "C7",
        "final_amount": 10**6,
    }
    tables["retail_orders"] = [
        row | outcome_overrides if (row["order_date"] or date.min) >= first_day else row
        for row in reversed(tables["retail_orders"])
    ]
    assert collect_sorted_rows(
        model(spark, source_dir(**tables)), *columns
    ) == collect_sorted_rows(model(spark, awkward_dir), *columns)


def test_customer_reach_is_within_five_percent(spark, large):
    expected_sql = """
        SELECT period, channel_id, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, strftime(order_date, '%Y') AS year,
                unnest([strftime(order_date, '%Y-%m'), year || '-Q' || quarter(order_date), year, 'all']) AS period
            FROM dated_orders WHERE customer_id IS NOT NULL
        )
        GROUP BY period, CUBE (channel_id)
    """
    estimates = collect_sorted_rows(reports.approx_customer_reach(spark, large))
    for actual, expected in zip(
        estimates, sort_rows(fetch_sql_rows(large, expected_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_quantiles_are_order_values_within_rank_tolerance(spark, large):
    expected_sql = """
        SELECT month_start, channel_id, list(final_amount ORDER BY final_amount) FROM dated_orders
        WHERE final_amount IS NOT NULL GROUP BY ALL
    """
    estimates = collect_sorted_rows(reports.approx_order_value_quantiles(spark, large))
    for actual, (month, channel_id, values) in zip(
        estimates, sort_rows(fetch_sql_rows(large, expected_sql)), strict=True
    ):
        assert actual[:3] == (month, channel_id, len(values))
        for value, quantile in zip(actual[3:], (0.5, 0.9, 0.99)):
            low = int((quantile - 0.005) * len(values))
            high = int(np.ceil((quantile + 0.005) * len(values)))
            assert value in values[max(low - 1, 0) : high]


def test_audit_sample_is_complete_uniform_and_deterministic(spark, small, configure):
    population_sql = """
        SELECT order_id, month_start, channel_id, count(*) OVER peers, final_amount,
            (SELECT coalesce(sum(net), 0) FROM priced_items i WHERE i.order_id = o.order_id),
            percent_rank() OVER (peers ORDER BY order_id)
        FROM dated_orders o WINDOW peers AS (PARTITION BY month_start, channel_id)
    """
    percentiles = {row[:-1]: row[-1] for row in fetch_sql_rows(small, population_sql)}
    sample = collect_sorted_rows(reports.audit_sample_orders(spark, small))
    assert Counter(row[1:4] for row in set(sample)) == {
        row[1:4]: min(row[3], 25) for row in percentiles
    }
    assert set(sample) <= percentiles.keys()
    assert 0.45 < np.mean([percentiles[row] for row in sample if row[3] > 25]) < 0.55

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(reports.audit_sample_orders(spark, small)) == sample


@pytest.mark.parametrize("query", WITHOUT_SQL, ids=lambda query: query.__name__)
def test_empty_sources_return_no_rows(spark, source_dir, query):
    assert query(spark, source_dir()).collect() == []
