"""Tests of reports against hand-computed results, covering nulls, ties and boundary dates."""

from datetime import date, datetime, timedelta

import pytest

from aislewise.plans import funnel, index, orders, shops, terms
from tests.support import sort_rows, collect_sorted, write_tables


def september_date(day):
    return date(2022, 8, 31) + timedelta(days=day)


def make_browsing_row(user_id, day, country="Sur", vertical="market", **flags):
    row = {
        "user_id": user_id,
        "country": country,
        "vertical": vertical,
        "tribe": "Groceries",
    }
    return row | {"session_date": september_date(day)} | (flags or {"shop_list": 1})


def order(user_id, order_id, day, ordered_at=None, **counters):
    row = {"user_id": user_id, "order_id": order_id, "ordered_at": ordered_at}
    return row | {"order_date": september_date(day), "business_type_id": 2} | counters


@pytest.fixture(scope="module")
def funnel_dir(tmp_path_factory):
    rows = [
        make_browsing_row("1", 1, shop_list=1, shop_details=1),
        make_browsing_row("1", 61, "Norte", transacted=1, shop_details=None),
        make_browsing_row("2", 5, shop_list=1, shop_details=1),
        make_browsing_row("2", 5, shop_list=1, shop_details=1),
        make_browsing_row("2", 6, None, None, add_to_cart=1),
        make_browsing_row("3", 0),
        make_browsing_row("3", 62),
        make_browsing_row("NOT_SET", 5),
    ]
    return write_tables(tmp_path_factory.mktemp("funnel"), funnel_sessions=rows)


def test_conversion_counts_distinct_users_per_subtotal(spark, funnel_dir):
    report_df = funnel.funnel_conversion(spark, funnel_dir)
    counts_df = report_df.select(*report_df.columns[:5], "n_add_to_cart", "conversion")
    assert collect_sorted(counts_df) == sort_rows(
        [
            ("country_vertical", "Sur", "market", 2, 2, 0, 0.0),
            ("country_vertical", "Norte", "market", 1, 0, 0, 1.0),
            ("country_vertical", None, None, 1, 0, 1, 0.0),
            ("country", "Sur", None, 2, 2, 0, 0.0),
            ("country", "Norte", None, 1, 0, 0, 1.0),
            ("country", None, None, 1, 0, 1, 0.0),
            ("vertical", None, "market", 2, 2, 0, 0.5),
            ("vertical", None, None, 1, 0, 1, 0.0),
            ("all", None, None, 2, 2, 1, 0.5),
        ]
    )


def test_dropoff_uses_furthest_step_across_countries_and_reports_skipped_steps(
    spark, funnel_dir
):
    assert collect_sorted(funnel.funnel_dropoff(spark, funnel_dir)) == [
        ("N_Food_&_N_QC", None, "add_to_cart", 1, 1, 1.0),
        ("N_Food_&_N_QC", "market", "shop_details", 1, 0, 0.5),
        ("N_Food_&_N_QC", "market", "transacted", 1, 1, 0.5),
    ]


def test_rolling_window_spans_seven_days_and_excludes_visits_before_period(
    spark, funnel_dir
):
    rows = funnel.rolling_active_browsers(spark, funnel_dir).collect()
    assert len(rows) == 2 * 61
    counts = {(row.vertical, row.session_date): tuple(row[2:]) for row in rows}
    market_counts = [
        counts["market", september_date(day)] for day in (1, 5, 7, 8, 11, 12, 61)
    ]
    assert market_counts == [
        (1, 1, 1),
        (1, 2, 1),
        (0, 2, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 0),
        (1, 1, 0),
    ]
    assert [counts[None, september_date(day)] for day in (5, 6, 13)] == [
        (0, 0, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]


def test_trending_terms_rank_by_visitor_growth_between_full_weeks(spark, tmp_path):
    def make_search_row(ts_parts, visitor_id, text):
        return {
            "search_ts": datetime(2022, *ts_parts),
            "visitor_id": visitor_id,
            "search_text": text,
        }

    rows = [
        make_search_row((9, 4, 23, 59), "a", "sal"),
        make_search_row((9, 11, 23, 59), "a", "pan"),
    ]
    rows += [
        make_search_row((9, 12), visitor_id, "PAN!")
        for visitor_id in ("a", "b", "b", None)
    ]
    rows += [
        make_search_row((9, 18, 23), "a", "sal"),
        make_search_row((9, 13), "a", "7"),
    ]
    rows += [
        make_search_row((10, 30, 23, 59), "a", f"te {letter * 2}")
        for letter in "kjihgfedcba"
    ]
    rows += [
        make_search_row((9, 19), "c", "sal"),
        make_search_row((10, 31), "a", "vino"),
    ]
    report_df = terms.trending_terms(spark, write_tables(tmp_path, menu_searches=rows))
    assert sorted(report_df.collect()) == [
        (september_date(12), 1, "pan", 2, 1, 1),
        (september_date(12), 2, "sal", 1, 0, 1),
        *(
            (date(2022, 10, 24), rank, f"te {c * 2}", 1, 0, 1)
            for rank, c in enumerate("abcdefghij", 1)
        ),
    ]


def test_search_attribution_uses_inclusive_24_hour_lookback(spark, tmp_path):
    def make_search_row(user_id, search_ts, text):
        return {"user_id": user_id, "search_ts": search_ts, "search_text": text}

    first_ts = datetime(2022, 9, 1)
    late_ts = datetime(2022, 11, 1, 0, 30)
    lookback_start = first_ts - timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    input_dir = write_tables(
        tmp_path,
        customer_orders=[
            order(1, 10, 1, first_ts),
            order(1, 10, 1, first_ts, n_market=1),
            order(2, 20, 1, first_ts),
            order(3, 30, 61, late_ts),
            order(3, 31, 62, late_ts),
            order(4, 40, 5),
        ],
        menu_searches=[
            make_search_row("1", lookback_start, "Pan"),
            make_search_row("1", first_ts, "!!"),
            make_search_row("2", lookback_start - epsilon, "pan"),
            make_search_row("2", first_ts + epsilon, "pan"),
            make_search_row("02", first_ts, "pan"),
            make_search_row("3", late_ts, "vino"),
            make_search_row("3", late_ts, "sal"),
            make_search_row("3", None, "agua"),
        ],
    )
    assert collect_sorted(orders.search_order_attribution(spark, input_dir)) == [
        (1, 10, first_ts, True, lookback_start, "pan"),
        (2, 20, first_ts, False, None, None),
        (3, 30, late_ts, False, late_ts, "sal"),
    ]


def test_payments_match_orders_on_same_or_adjacent_day(spark, tmp_path):
    payments = [("1", 1), ("1", 1), ("1", 3), ("1", 6), ("2", 1), ("03", 9)]
    input_dir = write_tables(
        tmp_path,
        funnel_sessions=[
            make_browsing_row(*payment, transacted=1) for payment in payments
        ]
        + [make_browsing_row("3", 9)],
        customer_orders=[
            order(1, None, 1, n_market=1, n_pets=1),
            order(1, 11, 1, n_market=2),
            order(1, 12, 4, n_market=3),
            order(2, 20, 0, n_market=1),
            order(3, 30, 9, n_market=1),
            order(None, 40, 9, n_market=1),
        ],
    )
    assert collect_sorted(orders.payment_order_reconciliation(spark, input_dir)) == [
        ("03", "market", september_date(9), 1, 0, "funnel_only"),
        ("1", "market", september_date(1), 1, 2, "same_day"),
        ("1", "market", september_date(3), 1, 0, "adjacent_day"),
        ("1", "market", september_date(4), 0, 1, "adjacent_day"),
        ("1", "market", september_date(6), 1, 0, "funnel_only"),
        ("1", "pets", september_date(1), 0, 1, "orders_only"),
        ("2", "market", september_date(1), 1, 0, "funnel_only"),
        ("3", "market", september_date(9), 0, 1, "orders_only"),
    ]


def test_history_intervals_span_missing_days_and_restart_when_vertical_reverts(
    spark, tmp_path
):
    snapshots = [
        (1, "Market"),
        (2, "MARKET"),
        (3, None),
        (5, "Market"),
        (6, "Market"),
        (6, "Pets"),
    ]
    snapshots += [(7, "Market"), (7, "Market")]
    rows = [
        {"shop_id": 1, "snapshot_date": september_date(day), "business_name": name}
        for day, name in snapshots
    ]
    rows += [rows[0] | {"shop_id": None}, rows[0] | {"snapshot_date": None}]
    history_df = shops.shop_vertical_history(
        spark, write_tables(tmp_path, partner_snapshots=rows)
    )
    assert collect_sorted(history_df) == [
        (1, september_date(1), september_date(5), "market", 3, september_date(6)),
        (1, september_date(6), september_date(6), "pets", 1, september_date(7)),
        (1, september_date(7), september_date(7), "market", 1, None),
    ]


def test_product_is_misclassified_only_if_another_centroid_is_strictly_closer(
    spark, tmp_path
):
    products = [
        ("pan", "Bread"),
        ("vino", "Bread"),
        ("vino", "Wine"),
        ("vino", "Cellar"),
    ]
    products += [("vino", ""), ("vino", None), ("7", "Wine")]
    input_dir = write_tables(
        tmp_path,
        word_vectors=[
            {"word": "pan", "vector": [5, 0]},
            {"word": "vino", "vector": [0, 2]},
        ],
        products=[
            {
                "product_id": str(i),
                "country_id": 1,
                "product_name": name,
                "category_path": path,
            }
            for i, (name, path) in enumerate(products)
        ],
    )
    assert collect_sorted(index.misfiled_products(spark, input_dir)) == [
        (1, "Bread", pytest.approx(0.5**0.5), "Cellar", 1.0)
    ]
