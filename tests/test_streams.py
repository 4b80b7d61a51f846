"""Tests that streaming jobs match batch results across incremental loads and interrupted runs.

Load timestamps in the `awkward_dir` tables are independent of event dates, so every load contains
late-arriving rows, duplicates of earlier rows, and rows whose join matches arrive in a later load.
"""

from datetime import date, datetime

import pytest

from aislewise.plans.study_sql import NESTED_SEARCH_LOG
from aislewise.sources.tables import DailyTable
from aislewise.streaming import searches, searches_sql, users, users_sql
from tests.support import (
    assert_matches_sql,
    append_file,
    copy_loads,
    stopping_at,
    collect_sorted,
    write_tables,
)

LOAD_BOUNDARIES = [
    datetime.min,
    *(datetime(2022, *day) for day in [(9, 1), (10, 1), (10, 15)]),
    datetime.max,
]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (users.stream_funnel_flags, users_sql.FUNNEL_FLAGS),
        (users.stream_user_segments, users_sql.USER_SEGMENTS),
        (users.stream_purchase_latency, users_sql.PURCHASE_LATENCY),
        (searches.stream_menu_search_counts, searches_sql.MENU_SEARCH_COUNTS),
        (searches.stream_abandoned_searches, searches_sql.ABANDONED_SEARCHES),
    ],
    ids=["flags", "segments", "latency", "counts", "abandoned"],
)
def test_output_is_exactly_once_when_interrupted_before_or_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement
):
    def stage_load(load_index):
        return copy_loads(
            awkward_dir,
            tmp_path / "inbox",
            *LOAD_BOUNDARIES[load_index : load_index + 2],
        )

    def run(input_dir):
        return job(
            spark, input_dir, store_dir=str(tmp_path / "store"), files_per_batch=1
        )

    input_dir = stage_load(0)
    assert_matches_sql(run(input_dir), input_dir, statement)
    for load_index, after_commit in [(1, True), (2, False)]:
        with stopping_at(monkeypatch, "current", once_published=after_commit):
            run(stage_load(load_index))
    assert_matches_sql(run(stage_load(3)), awkward_dir, statement)
    assert_matches_sql(run(input_dir), awkward_dir, statement)


def test_searches_join_sessions_across_loads_exactly_once(spark, awkward_dir, tmp_path):
    store_dir = tmp_path / "store"
    for load_index in range(4):
        input_dir = copy_loads(
            awkward_dir,
            tmp_path / "inbox",
            *LOAD_BOUNDARIES[load_index : load_index + 2],
        )
        log_df = searches.stream_nested_search_users(
            spark, input_dir, store_dir=str(store_dir)
        )
        assert_matches_sql(log_df, input_dir, NESTED_SEARCH_LOG)
        # Delete the batch's checkpoint commit file to simulate a crash just after the write.
        for commit_file in store_dir.glob(f"**/checkpoint/commits/*{load_index}*"):
            commit_file.unlink()


@pytest.mark.parametrize(
    "job", [users.stream_purchase_latency, searches.stream_nested_search_users]
)
def test_micro_batch_prunes_partitions_and_uses_no_state_store(
    spark, tmp_path, monkeypatch, job
):
    def make_table_rows(day):
        visit = {"visitor_id": "v", "visit_id": 1, "platform": "iOS"}
        order = {
            "user_id": 7,
            "order_id": day,
            "ordered_at": datetime(2022, 9, day, 12),
        }
        return {
            "customer_orders": [
                order | {"order_date": date(2022, 9, day), "business_type_id": 2}
            ],
            "nested_searches": [
                visit | {"search_date": date(2022, 9, day), "search_text": "pan"}
            ],
            "web_sessions": [visit | {"session_date": date(2022, 9, day)}],
        }

    input_dir = write_tables(tmp_path / "inbox", **make_table_rows(5))
    store_dir = tmp_path / "store"
    job(spark, input_dir, store_dir=str(store_dir))
    for name, rows in make_table_rows(9).items():
        append_file(input_dir, name, rows)
    original_scan, days_read = DailyTable._scan, set()

    def record_scan(table, names):
        if "/seen/" in table.folders()[0]:
            days_read.update(name[-10:] for name in names)
        return original_scan(table, names)

    monkeypatch.setattr(DailyTable, "_scan", record_scan)
    job(spark, input_dir, store_dir=str(store_dir))
    assert days_read == {"2022-09-09"} and not list(store_dir.rglob("state"))


def test_term_matches_same_product_across_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run(since, until):
        input_dir = copy_loads(awkward_dir, tmp_path / "inbox", since, until)
        return searches.stream_search_matches(
            spark, input_dir, store_dir=str(tmp_path / "store")
        )

    with stopping_at(monkeypatch, "log", once_published=True):
        run(LOAD_BOUNDARIES[0], LOAD_BOUNDARIES[2])
    log_df = run(LOAD_BOUNDARIES[2], LOAD_BOUNDARIES[4])
    searches_df = log_df.drop("product_id", "cosine")
    assert_matches_sql(searches_df, awkward_dir, searches_sql.SEARCHES_WITH_TERMS)
    matches = log_df.select("term", "product_id").distinct().collect()
    assert len(matches) == len({match.term for match in matches})


def test_late_cart_event_retracts_abandoned_search(spark, tmp_path):
    def collect_abandoned():
        result = searches.stream_abandoned_searches(
            spark, input_dir, store_dir=str(tmp_path / "store")
        )
        return collect_sorted(result.select("user_id", "last_search_text"))

    visit = {"visitor_id": "v", "visit_id": 1, "platform": "iOS", "user_id": "7"}
    session = visit | {"session_date": date(2022, 9, 5), "tribe": "Groceries"}
    search = visit | {"search_ts": datetime(2022, 9, 5, 12), "search_text": "pan"}
    input_dir = write_tables(tmp_path / "inbox", menu_searches=[search])
    assert collect_abandoned() == []
    append_file(input_dir, "funnel_sessions", [session])
    assert collect_abandoned() == [("7", "pan")]
    append_file(input_dir, "funnel_sessions", [session | {"cart_clicked": 1}])
    assert collect_abandoned() == []
