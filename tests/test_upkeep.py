"""Tests that the purge removes all data of deleted accounts, even when rerun or interrupted."""

from datetime import datetime

import duckdb
import pytest

from aislewise.operators.searches import search_log
from aislewise.period import STUDY_PERIOD
from aislewise.plans.loads import search_log_table
from aislewise.plans.study import Study
from aislewise.plans.upkeep import deleted_accounts_purge
from aislewise.plans.upkeep_sql import DELETED_IDS, PURGE_COUNTS, PURGED_TABLES
from aislewise.sources.inputs import InputTables
from aislewise.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    run_sql,
    stopping_at,
    collect_sorted,
    write_tables,
)


def test_rerun_after_interruption_purges_all_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    study = Study(InputTables(spark, awkward_dir), STUDY_PERIOD, store_dir)
    study.build_cohort_searches()
    monkeypatch.setattr(
        Study, "build_base", lambda _: pytest.fail("the base was rebuilt")
    )
    monkeypatch.setattr(
        Study, "build_cohort_searches", lambda _: pytest.fail("it was rebuilt")
    )
    with stopping_at(monkeypatch, "user_base", once_published=True):
        deleted_accounts_purge(spark, awkward_dir, store_dir=store_dir)
    deleted_accounts_purge(spark, awkward_dir, store_dir=store_dir)

    stored_dfs = {
        "user_base": study.base(),
        "search_log": search_log_table(spark, store_dir, STUDY_PERIOD).read(),
        "cohort_searches": study.table("cohort_searches").read(),
    }
    for name, table_sql in PURGED_TABLES.items():
        expected_sql = (
            f"FROM ({table_sql}) WHERE (user_id IN ({DELETED_IDS})) IS NOT TRUE"
        )
        assert_matches_sql(stored_dfs[name], awkward_dir, expected_sql)
    ids_on_disk = duckdb.read_parquet(f"{store_dir}/**/*.parquet", union_by_name=True)[
        "user_id"
    ].fetchall()
    deleted_ids = set(zip(run_sql(awkward_dir, DELETED_IDS)[0].to_pylist()))
    assert deleted_ids and deleted_ids.isdisjoint(ids_on_disk)


def test_purge_warns_about_versions_left_by_another_run(spark, tmp_path):
    leftover_dir = (
        tmp_path / f"store/study/{STUDY_PERIOD.label}/user_base/data/write=wearlier"
    )
    leftover_dir.mkdir(parents=True)
    with pytest.warns(UserWarning, match="write=wearlier"):
        deleted_accounts_purge(
            spark, write_tables(tmp_path), store_dir=str(tmp_path / "store")
        )
    assert leftover_dir.exists()


def test_searches_and_accounts_are_not_recomputed_per_table(
    spark, awkward_dir, monkeypatch
):
    original_replace = StoredTable.replace
    files_per_write = []

    def replace_spy(table, df, **kwargs):
        files_per_write.append(" ".join(df.inputFiles()))
        return original_replace(table, df, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    assert_matches_sql(
        deleted_accounts_purge(spark, awkward_dir), awkward_dir, PURGE_COUNTS
    )
    for name in ("menu_searches", "nested_searches", "partner_snapshots"):
        assert (
            sum(f"{name}.parquet" in input_files for input_files in files_per_write)
            == 1
        )
    assert not any(
        "app_users.parquet" in input_files for input_files in files_per_write
    )


def test_missing_tables_are_not_built_from_a_stale_log(spark, awkward_dir, tmp_path):
    stale_df = search_log(InputTables(spark, awkward_dir), STUDY_PERIOD).limit(0)
    search_log_table(spark, str(tmp_path), STUDY_PERIOD).replace(stale_df)
    report_df = deleted_accounts_purge(spark, awkward_dir, store_dir=str(tmp_path))
    expected_sql = f"FROM ({PURGE_COUNTS}) WHERE output_name != 'search_log'"
    assert_matches_sql(report_df, awkward_dir, expected_sql)


def test_purge_counts_duplicates_and_nulls_and_removes_only_exact_id_matches(
    spark, tmp_path
):
    flags = [
        (7, True),
        (7, True),
        (7, None),
        (8, True),
        (8, False),
        (9, None),
        (None, True),
    ]
    users = ["7", "7", "07", "8", "9", "", None, None]
    input_dir = write_tables(
        tmp_path,
        app_users=[{"user_id": user, "is_deleted": flag} for user, flag in flags],
        menu_searches=[
            {"search_ts": datetime(2022, 9, 5), "user_id": user} for user in users
        ],
    )
    assert collect_sorted(deleted_accounts_purge(spark, input_dir)) == [
        ("search_log", None, 8, 6, 1)
    ]
