"""Test reports and audits against hand-computed results for a small dataset. Comments show the calculations."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    make_change,
    channel,
    make_item,
    jan,
    order,
    product,
    snapshots,
)
from tests.compare import collect_sorted_rows
from tillhouse import audits, models, reports
from tillhouse.audits.keys import ACCEPTED_ITEMS

JANUARY = {"month": " january", "year": 2025}
ASSISTED_ORDER_FIELDS = {"store_id": "S1", "employee_id": "E1", "customer_id": "C1"}


@pytest.fixture(scope="module")
def shop(source_dir) -> str:
    """Write the sample source tables and return their directory.

    Channel 1 has a 5% commission, an acquisition cost of 2 per order, and a fixed cost of 10 on each of its
    three snapshot dates. Unit costs are 4 for P1 and 10 for P2.

        order  day  channel  billed  items
        A      23   1        100     3 P1 at 20 less 5, and 1 P2 at 45: net 100, cost 22
        B      24   1        60      5 P1 at 10: net 50, cost 20
        C      24   9        30      1 unknown product at 30, and 2 P2 with a null price: net 30, cost 20
        D      24   1        40      none; returned
    """
    order_a = order("A", jan(23), final_amount=100, **ASSISTED_ORDER_FIELDS)
    visit = {
        "count_id": 1,
        "visit_date": jan(5),
        "channel": 1,
        "store_id": "S1",
        "employee_id": "E1",
        "visits": 8,
    }
    rating = {"rating_id": 1, "order_id": "A", "score": 5, "rated_at": "2025-02-03"}
    return source_dir(
        retail_orders=[
            order_a,
            order_a,
            order("B", final_amount=60, status=" Fulfilled", **ASSISTED_ORDER_FIELDS),
            order("C", channel=9, final_amount=30, store_id="S2"),
            order("D", final_amount=40, store_id="S1", status="returned"),
        ],
        order_items=[
            *[make_item("A1", "A", quantity=3, unit_price=20, discount=5)] * 2,
            make_item("A2", "A", "P2", unit_price=45),
            make_item("B1", "B", quantity=5),
            make_item("C1", "C", "P9", unit_price=30),
            make_item("C2", "C", "P2", quantity=2, unit_price=None),
            make_item("X1", None, quantity=-1),
        ],
        order_changes=[
            make_change(1, jan(30), "U", order("D", jan(23), final_amount=35))
        ],
        products=[product("P1"), product("P2", cost_price=10, category=None)],
        channels=[channel(1)],
        channel_snapshots=snapshots([jan(22), jan(23), jan(24)], channel(1)),
        retail_customers=[{"customer_id": "C1"}],
        stores=[
            {"store_id": "S1", "area_sqm": 50, "monthly_rent": 7},
            {"store_id": "idle", "monthly_rent": 3},
        ],
        employees=[
            {
                "employee_id": "E1",
                "store_id": "S1",
                "team_id": "T",
                "base_salary": 11,
                "commission_rate": 0.1,
            }
        ],
        monthly_targets=[
            {
                "target_id": "channel",
                "target_level": "channel",
                "channel": 1,
                "target_orders": 6,
                **JANUARY,
            },
            {
                "target_id": "staff",
                "target_level": "employee",
                "employee_id": "E1",
                "target_avg_order": 100,
                **JANUARY,
            },
            {
                "target_id": "store",
                "target_level": "store",
                "store_id": "S1",
                "target_revenue": 310,
                **JANUARY,
            },
            {
                "target_id": "team",
                "target_level": "team",
                "team_id": "T",
                "target_conversion_rate": 0.5,
                **JANUARY,
            },
        ],
        rate_targets=[
            {"target_id": "channel", "target_roi": 2},
            {"target_id": "staff", "target_upsell_rate": 0.25},
            {"target_id": "store", "target_customer_satisfaction": 4},
        ],
        visit_counts=[
            visit,
            visit,
            {**visit, "count_id": 2, "employee_id": None, "visits": 12},
        ],
        order_ratings=[
            rating,
            rating,
            {**rating, "rating_id": 2, "score": 2},
            {**rating, "rating_id": 3, "score": 9},
        ],
    )


EXPECTED = {
    # Order C's item with a null price has a cost of 20 but no profit.
    reports.daily_channel_sales: (
        "order_date channel_id lines amount cost_amount profit_amount",
        [
            (jan(23), 1, 2, 100, 22, 78),
            (jan(24), 0, 2, 30, 20, 30),
            (jan(24), 1, 1, 50, 20, 30),
        ],
    ),
    # Commission is 5% of 100, acquisition cost is 2 per order, and daily fixed cost is 310 / 31.
    reports.channel_costs_daily: (
        "order_date channel_id commission_cost cac_cost fixed_cost_alloc net_revenue",
        [
            (jan(23), 1, 5, 2, 10, 83),
            (jan(24), 0, 0, None, 0, None),
            (jan(24), 1, 5, 4, 10, 81),
        ],
    ),
    # Profit is 200 - 42 - 10 - 6 - 30. Fixed cost includes the 22nd, which has no orders.
    reports.channel_monthly_profit: (
        "channel_id revenue goods_cost commission_cost cac_cost fixed_cost profit",
        [(0, 30, 20, 0, 0, 0, 10), (1, 200, 42, 10, 6, 30, 112)],
    ),
    reports.channel_item_counts: (
        "order_date channel order_count empty_orders item_count items_per_order revenue",
        [
            (jan(23), 1, 1, 0, 2, 2, 100),
            (jan(24), 1, 2, 1, 1, 0.5, 100),
            (jan(24), 9, 1, 0, 2, 2, 30),
        ],
    ),
    # Contribution is 78 + 30 - 7 - 11; sales per square metre are 150 / 50.
    reports.store_monthly_profit: (
        "store_id amount gross_profit rent salaries contribution amount_per_sqm",
        [("S1", 150, 108, 7, 11, 90, 3), ("idle", 0, 0, 3, 0, -3, None)],
    ),
    reports.employee_commissions: (
        "employee_id orders revenue commission pay store_rank",
        [("E1", 2, 160, 16, 27, 1)],
    ),
    reports.target_attainment: (
        "target_id actual_orders actual_revenue revenue_attainment order_attainment",
        [
            ("channel", 3, 200, None, 0.5),
            ("staff", 2, 160, None, None),
            ("store", 3, 200, 200 / 310, None),
            ("team", 2, 160, None, None),
        ],
    ),
    # Toys: 55 + 50. UNKNOWN: 45 + 30.
    reports.category_growth: (
        "category amount previous_amount",
        [("Toys", 105, None), ("UNKNOWN", 75, None)],
    ),
    reports.weekly_brand_sales: (
        "week_start units amount weekend_amount profit_amount",
        [(jan(20), 12, 180, 0, 138)],
    ),
    # Channel 1 has orders of 40, 60 and 100.
    reports.approx_order_value_quantiles: (
        "channel_id orders p50 p90 p99",
        [(0, 1, 30, 30, 30), (1, 3, 60, 100, 100)],
    ),
    reports.top_products_by_category: (
        "category place product_id units amount profit_amount",
        [("Toys", 1, "P1", 8, 105, 73), ("UNKNOWN", 1, "P2", 3, 45, 35)],
    ),
    # The cumulative share of total sales (180) is 58% before P2 and 83% before P9.
    reports.product_abc_classes: (
        "place product_id amount abc_class",
        [(1, "P1", 105, "A"), (2, "P2", 45, "A"), (3, "P9", 30, "B")],
    ),
    # A discount of 5 on 60 falls in the "light" band.
    reports.discount_band_margins: (
        "category band lines discount amount profit_amount",
        [
            ("Toys", "light", 1, 5, 55, 43),
            ("Toys", "none", 1, 0, 50, 30),
            ("UNKNOWN", "none", 2, 0, 75, 65),
        ],
    ),
    reports.payment_status_mix: (
        "payment_method orders fulfilled returned order_share",
        [("UNKNOWN", 4, 190, 40, 1)],
    ),
    # The only known customer cost 2 to acquire and spent 100 + 60.
    reports.channel_acquisition_payback: (
        "channel_id acquisition_cost revenue_30d payback_90d",
        [(1, 2, 160, 80)],
    ),
    reports.approx_best_sellers: (
        "channel_id place product_id lines total_lines",
        [
            (0, 1, "P2", 1, 2),
            (0, 2, "P9", 1, 2),
            (1, 1, "P1", 2, 3),
            (1, 2, "P2", 1, 3),
        ],
    ),
    reports.channel_change_log: (
        "run_date channel_id outcome",
        [(jan(23), 1, "new"), (jan(24), 0, "new"), (jan(24), 1, "unchanged")],
    ),
    # Order A and its first item are each duplicated in the source.
    audits.staging_key_violations: (
        "order_item_id item_copies order_copies",
        [("A1", 2, 2), ("A2", 1, 2)],
    ),
    # All items were recorded on the 24th.
    audits.late_arrival_profile: (
        "days_late lines amount loaded_share",
        [(0, 3, 80, 0.6), (1, 2, 100, 1)],
    ),
    audits.daily_distinct_keys: (
        "order_date channel_count order_count product_count item_count new_products",
        [(jan(23), 1, 1, 2, 2, 2), (jan(24), 2, 2, 3, 3, 1)],
    ),
    audits.order_total_gaps: (
        "order_id line_count line_amount gap",
        [("B", 1, 50, 10), ("D", 0, 0, 40)],
    ),
    audits.broken_references: (
        "link missing_id row_count",
        [("channel", "9", 1), ("product", "P9", 1), ("store", "S2", 1)],
    ),
    audits.quarantine_bad_lines: (
        "item_id reason broken_rules",
        [("C1", "no_product", 1), ("C2", "no_price", 1), ("X1", "no_order", 2)],
    ),
    # The correction moves order D to the 23rd and reduces its amount from 40 to 35.
    audits.revenue_restatement: (
        "order_date orders_before orders_after revenue_change",
        [(jan(23), 1, 2, 35), (jan(24), 2, 1, -40)],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, shop, query):
    column_names, expected_rows = EXPECTED[query]
    assert (
        collect_sorted_rows(query(spark, shop), *column_names.split()) == expected_rows
    )


def test_rate_attainment_uses_matching_target(spark, shop):
    by_target = {
        row.target_id: row
        for row in reports.rate_target_attainment(spark, shop).collect()
    }
    # The team had 8 visits and 2 orders; the store had 20 visits and 3 orders.
    assert (
        by_target["team"].conversion_rate,
        by_target["team"].conversion_rate_attainment,
    ) == (0.25, 0.5)
    assert (
        by_target["store"].conversion_rate,
        by_target["store"].conversion_rate_attainment,
    ) == (0.15, None)
    assert (
        by_target["staff"].upsell_rate,
        by_target["staff"].upsell_rate_attainment,
    ) == (0.5, 2)
    assert (by_target["staff"].avg_order, by_target["staff"].avg_order_attainment) == (
        80,
        0.8,
    )
    # Scores of 5 and 2 count; the out-of-range 9 and the duplicate rating are excluded.
    assert (
        by_target["store"].customer_satisfaction,
        by_target["store"].customer_satisfaction_attainment,
    ) == (3.5, 0.875)
    # Revenue of 200 against costs of 10 + 6 + 30.
    assert (by_target["channel"].roi, by_target["channel"].roi_attainment) == (
        154 / 46,
        154 / 46 / 2,
    )
    assert (by_target["channel"].fulfilment_rate, by_target["store"].roi) == (
        2 / 3,
        None,
    )


def test_store_pacing_against_prorated_daily_target(spark, shop):
    pacing_by_date = dict(
        collect_sorted_rows(
            reports.store_target_pacing(spark, shop), "full_date", "ahead_by"
        )
    )
    assert len(pacing_by_date) == 31
    assert [pacing_by_date[jan(day)] for day in (1, 22, 23, 24, 31)] == [
        -10,
        -220,
        -130,
        -40,
        -110,
    ]


def test_every_item_is_either_accepted_or_quarantined(spark, shop, store):
    quarantined_df = audits.quarantine_bad_lines(spark, shop, store).select("item_id")
    all_items_df = quarantined_df.union(store.read(ACCEPTED_ITEMS).select("item_id"))
    assert collect_sorted_rows(all_items_df) == [
        ("A1",),
        ("A2",),
        ("B1",),
        ("C1",),
        ("C2",),
        ("X1",),
    ]


def test_quantiles_preserve_full_decimal_precision(spark, source_dir):
    amounts = [Decimal(f"1234567890123456.7{digit}") for digit in (6, 7, 8)]
    source_path = source_dir(
        retail_orders=[order(str(amount), final_amount=amount) for amount in amounts]
    )
    assert collect_sorted_rows(
        reports.approx_order_value_quantiles(spark, source_path), "p50", "p99"
    ) == [tuple(amounts[1:])]


def test_rollup_counts_distinct_orders_at_each_level(spark, shop):
    rollup_df = reports.sales_rollup(spark, shop).filter(
        "period = '2025-Q1' AND channel_type IS DISTINCT FROM 'UNKNOWN'"
    )
    assert collect_sorted_rows(
        rollup_df, "channel_type", "category", "lines", "orders", "amount"
    ) == [
        (None, None, 5, 3, 180),
        (None, "Toys", 2, 2, 105),
        (None, "UNKNOWN", 3, 2, 75),
        ("web", None, 3, 2, 150),
        ("web", "Toys", 2, 2, 105),
        ("web", "UNKNOWN", 1, 1, 45),
    ]


def test_trailing_sums_respect_window_boundaries(spark, source_dir):
    amounts = {
        "2025-02-10": 1,
        "2025-02-04": 2,
        "2025-02-03": 4,
        "2025-01-14": 8,
        "2025-01-13": 16,
        "2024-12-31": 32,
    }
    orders = [order(day, day, final_amount=amount) for day, amount in amounts.items()]
    trend_df = reports.channel_revenue_trend(
        spark, source_dir(retail_orders=orders, channels=[channel(1)])
    )
    assert collect_sorted_rows(trend_df)[-1] == (1, date(2025, 2, 10), 1, 3, 15, 7, 31)


def test_profiles_status_column(spark, shop):
    profile_df = audits.profile_source_columns(spark, shop).filter(
        "column_name = 'status'"
    )
    assert collect_sorted_rows(profile_df) == [
        ("retail_orders", "status", 5, 0, 3, 0, 1, 10)
    ]


def test_discount_response_regresses_quantity_on_discount_rate(spark, shop):
    toys_row, unknown_row = collect_sorted_rows(models.discount_response(spark, shop))
    assert toys_row[1:] == pytest.approx((2, 5, -24, 1))
    assert unknown_row == ("UNKNOWN", 1, None, None, None)


def test_rfm_scores_cohort_retention_and_channel_switching(spark, source_dir):
    purchases = [
        ("C1", jan(1), 1, 10),
        ("C1", jan(5), 2, 20),
        ("C1", "2025-03-06", 2, 5),
        ("C2", jan(9), 1, 50),
    ]
    orders = [
        order(
            str(day),
            day,
            customer_id=customer_id,
            channel=channel_id,
            final_amount=amount,
        )
        for customer_id, day, channel_id, amount in purchases
    ]
    source_path = source_dir(
        retail_orders=orders,
        channel_snapshots=snapshots(
            [day for _, day, *_ in purchases], channel(1), channel(2)
        ),
    )
    # With two customers, the lower value scores 1 and the higher 1 + floor(5 / 2).
    scores_df = reports.customer_rfm_scores(spark, source_path)
    assert [row[4:] for row in collect_sorted_rows(scores_df)] == [(3, 3, 1), (1, 1, 3)]
    assert collect_sorted_rows(reports.cohort_retention(spark, source_path)) == [
        (jan(1), 0, 2, 2, 1, 80),
        (jan(1), 2, 2, 1, 0.5, 5),
    ]
    assert collect_sorted_rows(reports.channel_switching(spark, source_path)) == [
        (1, 2, 1, 1, 4, 1),
        (2, 2, 1, 1, 60, 1),
    ]


def test_point_in_time_costs_and_stock_cover(spark, source_dir):
    source_path = source_dir(
        retail_orders=[order("old", "2025-06-02"), order("new", "2025-06-03")],
        order_items=[
            make_item("new", "new", quantity=7),
            make_item("old", "old", quantity=2),
        ],
        products=[product("P1", stock=10)],
        product_changes=[
            make_change(5, "2025-06-03 23:59", "U", product("P1", cost_price=6))
        ],
    )
    costs_df = reports.cost_at_sale_as_of(spark, source_path)
    assert [row[3:] for row in collect_sorted_rows(costs_df)] == [
        (5, 6, 42, 14),
        (None, 4, 8, 0),
    ]
    # 7 units sold in 28 days, so a stock of 10 covers 40 days.
    assert collect_sorted_rows(reports.product_stock_cover(spark, source_path)) == [
        ("P1", None, 10, 7, 40, date(2025, 6, 3))
    ]


def test_basket_pairs_and_frequent_itemsets(spark, source_dir):
    baskets = ["abc", "abc", "aab", "c"]
    items = [
        make_item(f"{n}-{position}", str(n), product_id)
        for n, basket in enumerate(baskets)
        for position, product_id in enumerate(basket)
    ]
    source_path = source_dir(order_items=items)
    assert collect_sorted_rows(
        reports.basket_product_pairs(spark, source_path, min_baskets=3)
    ) == [("a", "b", 3, 3, 3, 1, 1, 4 / 3)]
    itemsets = collect_sorted_rows(
        reports.frequent_product_sets(spark, source_path, min_baskets=2)
    )
    assert {"".join(product_ids): count for product_ids, _, count in itemsets} == {
        "ab": 3,
        "abc": 2,
        "ac": 2,
        "bc": 2,
    }


def test_identity_groups_link_accounts_transitively_by_email_and_phone(
    spark, source_dir
):
    # The contact details are synthetic.
    contacts = [
        ("c", " Jo@example.org", None),
        ("b", "jo@example.org", "0-55"),
        ("a", "", "(55)"),
        ("d", "", "000"),
    ]
    source_path = source_dir(
        retail_customers=[
            dict(zip(("customer_id", "email", "phone"), row)) for row in contacts
        ]
    )
    groups_df = reports.customer_identity_groups(spark, source_path)
    assert collect_sorted_rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_detects_revenue_anomaly_against_same_weekday_baseline(spark, source_dir):
    # The previous nine Mondays have a median of 100 and a median absolute deviation of 2.
    amounts = [120, *range(96, 105)]
    orders = [
        order(str(n), date(2025, 6, 30) - timedelta(weeks=n), final_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    anomalies_df = reports.revenue_anomaly_days(
        spark, source_dir(retail_orders=orders, channels=[channel(1)])
    )
    assert collect_sorted_rows(anomalies_df) == [
        (1, date(2025, 6, 30), 120, 100, 2, 10)
    ]


def test_reconciliation_flags_both_dates_after_order_date_change(spark, source_dir):
    date_change = make_change(1, jan(30), "U", order("A", jan(25)))
    source_path = source_dir(
        retail_orders=[order("A")],
        order_items=[make_item("1", "A")],
        order_changes=[date_change],
    )
    reconciliation_df = audits.reconcile_source_to_fact(spark, source_path)
    assert collect_sorted_rows(reconciliation_df) == [
        (jan(24), 1, 0, 10, 0, 0, 1),
        (jan(25), 0, 1, 0, 10, 1, 0),
    ]
