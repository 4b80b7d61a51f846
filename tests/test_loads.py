"""Test that incremental loads match full builds, even when rerun or interrupted."""

from datetime import date, datetime

from aislewise.period import STUDY_PERIOD
from aislewise.plans import loads
from aislewise.plans.loads_sql import FUNNEL_OUTCOMES
from aislewise.plans.study import Study, user_base_build
from aislewise.plans.study_sql import UNIFIED_SEARCHES, USER_BASE
from aislewise.sources.inputs import InputTables, get_latest_load_time
from aislewise.sources.tables import DailyTable, StoredTable
from tests.support import assert_matches_sql, copy_loads, stopping_at

OCTOBER, NOVEMBER = loads.LOAD_CUTOFFS


def test_user_base_matches_full_build_after_each_batch(spark, awkward_dir, tmp_path):
    study = Study(
        InputTables(spark, awkward_dir), STUDY_PERIOD, str(tmp_path / "store")
    )
    for since, until in [(None, OCTOBER), (OCTOBER, NOVEMBER)]:
        cumulative_dir = copy_loads(
            awkward_dir, tmp_path / "so_far", since or datetime.min, until
        )
        for _ in range(2):
            loads.merge_delivery(study, since, until)
            assert_matches_sql(study.base(), cumulative_dir, USER_BASE)

    loads.merge_delivery(study, None, OCTOBER)
    assert_matches_sql(study.base(), cumulative_dir, USER_BASE)


def test_restarted_merge_resumes_from_unfinished_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = str(tmp_path)
    loads.merge_delivery(
        Study(InputTables(spark, awkward_dir), STUDY_PERIOD, store), None, OCTOBER
    )
    with stopping_at(monkeypatch, "user_base", once_published=False):
        loads.user_base_merge(spark, awkward_dir, store_dir=store)

    merged_batches = []
    original_merge = loads.merge_delivery

    def merge_spy(study, *batch_bounds):
        merged_batches.append(batch_bounds)
        original_merge(study, *batch_bounds)

    monkeypatch.setattr(loads, "merge_delivery", merge_spy)
    user_base_df = loads.user_base_merge(spark, awkward_dir, store_dir=store)
    assert merged_batches == [(OCTOBER, NOVEMBER), (NOVEMBER, None)]
    assert_matches_sql(user_base_df, awkward_dir, USER_BASE)


def test_merge_resumes_from_full_build_watermark(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = str(tmp_path / "store")
    cutoff = datetime(2022, 10, 20)
    input_dir = copy_loads(awkward_dir, tmp_path / "inbox", datetime.min, cutoff)
    build_watermark = get_latest_load_time(
        Study(InputTables(spark, input_dir), STUDY_PERIOD).tables
    )
    row_counts = [user_base_build(spark, input_dir, store_dir=store).count()]
    copy_loads(awkward_dir, tmp_path / "inbox", cutoff, datetime.max)
    merged_batches = []
    original_merge = loads.merge_delivery

    def merge_spy(study, *batch_bounds):
        original_merge(study, *batch_bounds)
        merged_batches.append(batch_bounds)
        row_counts.append(study.base().count())

    monkeypatch.setattr(loads, "merge_delivery", merge_spy)
    for _ in range(2):
        assert_matches_sql(
            loads.user_base_merge(spark, input_dir, store_dir=store),
            input_dir,
            USER_BASE,
        )
    new_watermark = get_latest_load_time(
        Study(InputTables(spark, input_dir), STUDY_PERIOD).tables
    )
    assert merged_batches == [
        (build_watermark, NOVEMBER),
        (NOVEMBER, None),
        (new_watermark, None),
    ]
    assert row_counts == sorted(row_counts)


def test_backfill_rewrites_only_affected_partitions(
    spark, small_dir, tmp_path, monkeypatch
):
    def open_log():
        return DailyTable(
            spark, f"{store}/search_log/{STUDY_PERIOD.label}", "search_date"
        )

    store = str(tmp_path / "store")
    initial_dir = copy_loads(
        small_dir, tmp_path / "early", datetime.min, loads.BACKFILL_CUTOFF
    )
    assert (
        loads.search_log_backfill(spark, initial_dir, store_dir=store)
        .filter("is_rewritten")
        .isEmpty()
    )
    initial_partitions = set(open_log().folders())

    with stopping_at(monkeypatch, STUDY_PERIOD.label, once_published=False):
        loads.search_log_backfill(spark, small_dir, store_dir=store)
    assert_matches_sql(open_log().read(), initial_dir, UNIFIED_SEARCHES)

    for _ in range(2):
        days = loads.search_log_backfill(spark, small_dir, store_dir=store).collect()
        assert_matches_sql(open_log().read(), small_dir, UNIFIED_SEARCHES)
        unchanged = {
            date.fromisoformat(name[-10:])
            for name in initial_partitions & set(open_log().folders())
        }
        assert unchanged and unchanged == {
            day.search_date for day in days if not day.is_rewritten
        }


def test_every_funnel_row_is_stored_or_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loads.funnel_load_validated(spark, awkward_dir, store_dir=str(tmp_path))
    assert_matches_sql(
        DailyTable(spark, tmp_path / "funnel/accepted", "session_date").read(),
        awkward_dir,
        f"SELECT * EXCLUDE (outcome) FROM ({FUNNEL_OUTCOMES}) WHERE outcome = 'accepted'",
    )
    assert_matches_sql(
        StoredTable(spark, tmp_path / "funnel/quarantine").read(),
        awkward_dir,
        f"FROM ({FUNNEL_OUTCOMES}) WHERE outcome <> 'accepted'",
    )
