import pytest

from tests.builders import make_change, append_file, jan, order
from tests.compare import collect_sorted_rows
from tillhouse.days import Days
from tillhouse.jobs.ingest import (
    CATALOG,
    FRANCHISE_ORDERS,
    REJECTED_LINES,
    ingest_orders,
    ingest_products,
)
from tillhouse.jobs.masters import (
    CUSTOMER_TOTALS,
    ORDERS,
    PENDING_ORDERS,
    STORE_DAILY,
    add_recorded_orders,
    correct_orders,
    read_current_orders,
    merge_order_log,
    store_orders,
    update_customer_totals,
)
from tillhouse.sources import Sources


def test_merge_ignores_stale_out_of_order_changes(store, sources_of):
    def merge_changes(*changes):
        return store.run(
            merge_order_log,
            sources_of(order_changes=list(changes)).table("order_changes"),
        )

    store.run(
        store_orders,
        sources_of(
            retail_orders=[order("A", jan(1)), order("B", jan(2)), order("C", jan(9))]
        ),
    )
    newer_changes = [
        make_change(3, jan(20), "D", {"order_id": "A"}),
        make_change(4, jan(20), "U", order("B", jan(3), status=None)),
    ]
    assert merge_changes(*newer_changes) == Days.of([None, jan(1), jan(2), jan(3)])
    assert merge_changes(
        make_change(9, jan(19), "U", order("A")),
        make_change(2, jan(20), "U", order("B")),
        *newer_changes,
    ) == Days.of([])
    assert collect_sorted_rows(
        read_current_orders(store.release()),
        "order_id",
        "order_date",
        "status",
        "last_change_id",
    ) == [
        ("B", jan(3), None, 4),
        ("C", jan(9), "fulfilled", None),
    ]


def test_new_orders_are_inserted_unless_correction_arrived_first(store, sources_of):
    sources = sources_of(
        retail_orders=[order("A", jan(1))],
        order_changes=[make_change(1, jan(2), "D", {"order_id": "C"})],
    )
    store.run(store_orders, sources)
    store.run(merge_order_log, sources.table("order_changes"))
    append_file(
        sources.location,
        "retail_orders",
        [order("A", jan(1)), order("B", jan(3)), order("C", jan(4))],
    )
    assert store.run(store_orders, sources) == Days.of([jan(3)])
    assert collect_sorted_rows(read_current_orders(store.release()), "order_id") == [
        ("A",),
        ("B",),
    ]
    assert store.run(store_orders, sources) == Days.of([])


def test_corrections_update_store_totals_without_rewriting_order_files(
    store, sources_of
):
    changes = [
        make_change(2, jan(9), "U", order("A", jan(2), final_amount=7)),
        make_change(1, jan(8), "D", {"order_id": "A"}),
    ]
    sources = sources_of(
        retail_orders=[order("A", jan(1)), order("B", jan(2))], order_changes=changes
    )
    change_log = sources.table("order_changes")
    store.run(add_recorded_orders, sources)
    original_files = store.read(ORDERS).inputFiles()
    for batch_df in (change_log.filter("change_id = 2"), change_log):
        store.run(correct_orders, batch_df)
    corrected_orders = collect_sorted_rows(read_current_orders(store.release()))
    assert (store.read(ORDERS).inputFiles(), store.release().number) == (
        original_files,
        2,
    )
    assert collect_sorted_rows(store.read(STORE_DAILY)) == [(jan(2), None, 2, 17)]

    assert store.run(merge_order_log, change_log.limit(0)) == Days.of([jan(1), jan(2)])
    assert collect_sorted_rows(read_current_orders(store.release())) == corrected_orders
    assert not store.release().is_loaded(PENDING_ORDERS)


def test_late_orders_with_old_timestamps_are_stored(store, sources_of):
    sources = sources_of(retail_orders=[order("A", jan(5))])
    store.run(store_orders, sources)
    append_file(
        sources.location,
        "retail_orders",
        [order("same time", jan(5)), order("days earlier", jan(2))],
    )
    assert store.run(store_orders, sources) == Days.of([jan(2), jan(5)])
    assert read_current_orders(store.release()).count() == 3
    store.run(store_orders, sources)
    assert store.release().number == 2


def test_ingest_upserts_orders_keeping_highest_line_id(store, sources_of):
    def make_lines(first_id, *raw_lines):
        common_fields = {"feed": "orders", "file_name": f"{first_id}.csv"}
        return [
            {
                **common_fields,
                "line_id": first_id + n,
                "line_no": n + 1,
                "raw_line": text,
            }
            for n, text in enumerate(raw_lines)
        ]

    sources = sources_of(
        export_lines=make_lines(7, "header", "F1,2025-01-01,,,,,,,1,,", "")
    )
    store.run(ingest_orders, sources)
    append_file(
        sources.location,
        "export_lines",
        make_lines(10, "header", "F1,2025-01-02,,,,,,,2,,", ""),
    )
    store.run(ingest_orders, sources)
    assert collect_sorted_rows(
        store.read(FRANCHISE_ORDERS), "order_date", "final_amount", "line_id"
    ) == [(jan(2), 2, 11)]
    assert collect_sorted_rows(store.read(REJECTED_LINES), "line_id") == [(9,), (12,)]

    append_file(
        sources.location,
        "export_lines",
        make_lines(1, "header", "F1,2025-01-03,,,,,,,3,,", "F0,2025-01-03,,,,,,,4,,"),
    )
    store.run(ingest_orders, sources)
    assert collect_sorted_rows(
        store.read(FRANCHISE_ORDERS), "order_id", "final_amount"
    ) == [("F0", 4), ("F1", 2)]


def test_customer_totals_update_without_double_counting(store, sources_of):
    customers = [
        {
            "customer_id": "C1",
            "segment": "gold",
            "lifetime_value": 100,
            "total_orders": 2,
        }
    ]
    first_order = order("A", customer_id="C1")
    store.run(
        update_customer_totals,
        sources_of(retail_customers=customers, retail_orders=[first_order]),
    )
    orders = [
        first_order,
        order("B", None, customer_id="C1"),
        order("C", customer_id="C2"),
    ]
    store.run(
        update_customer_totals,
        sources_of(retail_customers=customers, retail_orders=orders),
    )
    assert collect_sorted_rows(store.read(CUSTOMER_TOTALS)) == [
        ("C1", "gold", 120, 4, jan(24), False),
        ("C2", "UNKNOWN", 10, 1, jan(24), True),
    ]


@pytest.mark.parametrize("job", [ingest_orders, ingest_products])
def test_reingesting_same_files_commits_nothing(spark, store, awkward_dir, job):
    store.run(job, Sources(spark, awkward_dir))
    store.run(job, Sources(spark, awkward_dir))
    assert store.release().number == 1


def test_malformed_lines_are_rejected_with_reason_and_raw_text(store, sources_of):
    # These malformed lines are synthetic test data.
    expected_rejections = {
        "\r": "blank",
        'P1,"open,,,,,,': "shape",
        "P1,,": "shape",
        ",,,,x,,,": "no_id",
        "P1,,,,1.005,,,": "bad_value",
    }
    raw_lines = ["header", 'P1," 12"" pan, red",,"",1.5,,-3,\r', *expected_rejections]
    lines = [
        {
            "line_id": n,
            "feed": "products",
            "file_name": "a b.csv",
            "line_no": n,
            "raw_line": text,
        }
        for n, text in enumerate(raw_lines, start=1)
    ]
    store.run(ingest_products, sources_of(export_lines=lines))
    assert (
        dict(collect_sorted_rows(store.read(REJECTED_LINES), "raw_line", "reason"))
        == expected_rejections
    )
    assert collect_sorted_rows(store.read(CATALOG)) == [
        ("P1", ' 12" pan, red', None, None, 1.5, None, -3, None, 2)
    ]
