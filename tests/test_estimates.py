"""Tests that sketch-based estimates match exact results within their documented error bounds."""

from collections import defaultdict
from datetime import date

import pytest

from aislewise.plans.funnel import SKETCH_BITS, approx_browser_reach
from aislewise.plans.funnel_sql import EXACT_BROWSER_REACH
from aislewise.plans.orders import approx_latency_quantiles
from aislewise.plans.orders_sql import ORDER_SEQUENCE_LATENCY, USER_ORDER_SEGMENTS
from aislewise.plans.terms import approx_frequent_terms
from aislewise.plans.terms_sql import SEARCH_TERMS
from tests.support import append_file, run_sql, collect_sorted, write_tables


def assert_reach_is_close(reach, folder):
    exact = {
        (row["grain"], row["span_start"], row["vertical"], row["n_rows"]): row[
            "n_users"
        ]
        for row in run_sql(folder, EXACT_BROWSER_REACH).to_pylist()
    }
    assert {row[:4]: row[4] for row in reach} == pytest.approx(exact, rel=0.04)


def test_reach_is_within_error_bounds(spark, data_dir):
    assert_reach_is_close(
        collect_sorted(approx_browser_reach(spark, data_dir)), data_dir
    )


def test_reach_above_sketch_capacity_ignores_duplicates_and_row_order(spark, tmp_path):
    rows = [
        {"session_date": date(2022, 9 + n % 2, 1 + n % 3), "user_id": f"u{n // 2}"}
        | {"tribe": "Groceries", "shop_list": 1}
        for n in range(16 << SKETCH_BITS)
    ]
    folder = write_tables(tmp_path, funnel_sessions=rows)
    baseline_df = approx_browser_reach(spark, folder)
    assert_reach_is_close(collect_sorted(baseline_df), folder)
    append_file(folder, "funnel_sessions", rows[::-3])
    assert collect_sorted(
        approx_browser_reach(spark, folder).drop("n_rows")
    ) == collect_sorted(baseline_df.drop("n_rows"))


def assert_frequent_terms_are_found(spark, folder):
    usage = run_sql(folder, SEARCH_TERMS).to_pylist()
    exact = {row["term"]: row["n_menu"] + row["n_nested"] for row in usage}
    total = sum(exact.values())
    rows = approx_frequent_terms(spark, folder).collect()
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.n_total == total and exact[row.term] >= 0.001 * total
        assert abs(row.approx_searches - exact[row.term]) <= 0.0005 * total


def test_frequent_terms_are_within_error_bounds(spark, data_dir):
    assert_frequent_terms_are_found(spark, data_dir)


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    texts = ["pan"] * 20_000 + ["justo"] * 121 + ["escaso"] * 59
    texts += [f"raro{n}".translate(digits_to_letters) for n in range(40_000)]
    rows = [{"search_text": text} for text in texts]
    folder = write_tables(tmp_path, menu_searches=rows[::2], nested_searches=rows[1::2])
    assert_frequent_terms_are_found(spark, folder)


def test_latency_quantiles_are_within_error_bounds(spark, data_dir):
    query = f"""
    SELECT segment, latency_days
    FROM ({ORDER_SEQUENCE_LATENCY}) JOIN ({USER_ORDER_SEGMENTS}) USING (user_id)
    WHERE order_number > 1 AND latency_days IS NOT NULL ORDER BY latency_days
    """
    gaps_by_segment = defaultdict(list)
    for row in run_sql(data_dir, query).to_pylist():
        gaps_by_segment[row["segment"]].append(row["latency_days"])

    rows = approx_latency_quantiles(spark, data_dir).collect()
    assert sorted(row.segment for row in rows) == sorted(gaps_by_segment)
    for segment, n_gaps, mean_days, *quantiles in rows:
        gaps = gaps_by_segment[segment]
        assert (n_gaps, mean_days) == (len(gaps), pytest.approx(sum(gaps) / len(gaps)))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            allowed_values = [
                gap
                for rank, gap in enumerate(gaps, 1)
                if abs(rank - probability * n_gaps) <= 1
            ]
            assert value in allowed_values
