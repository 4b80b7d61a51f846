"""Checked inputs, stored tables, the CSV corpus and scratch space."""

import csv
import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislewise.sources.corpus import read_corpus, write_corpus
from aislewise.sources.inputs import InputTables, SchemaError
from aislewise.sources.published import publish
from aislewise.sources.scratch import (
    Workspace,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from aislewise.sources.tables import DailyTable, KeyedTable, StoredTable
from aislewise.sources.versions import VersionStore
from aislewise.streaming.users import stream_funnel_flags
from aislewise.streaming.users_sql import FUNNEL_FLAGS
from tests.support import assert_matches_sql, append_file, sort_rows, collect_sorted

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 9, day) for day in (5, 6, 7))


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    append_file(tmp_path, "countries", pa.table({"country_id": ["1"]}))
    with pytest.raises(
        SchemaError, match="country_id should be bigint but is string.*is missing"
    ):
        InputTables(spark, tmp_path).open("countries")


def test_schema_validation_ignores_extra_columns_and_case(spark, tmp_path):
    append_file(
        tmp_path,
        "countries",
        pa.table({"note": [""], "Country": ["Sur"], "country_id": [1]}),
    )
    countries = InputTables(spark, tmp_path)["countries"]
    assert (countries.columns, collect_sorted(countries)) == (
        ["country_id", "country"],
        [(1, "Sur")],
    )


def test_date_partitioned_input_supports_batch_and_streaming_reads(
    spark, awkward_dir, tmp_path
):
    funnel = InputTables(spark, awkward_dir)["funnel_sessions"]
    funnel.write.partitionBy("session_date").parquet(
        str(tmp_path / "funnel_sessions.parquet")
    )
    assert collect_sorted(
        InputTables(spark, tmp_path)["funnel_sessions"]
    ) == collect_sorted(funnel)
    assert_matches_sql(
        stream_funnel_flags(spark, str(tmp_path)), awkward_dir, FUNNEL_FLAGS
    )


def test_replace_overwrites_table_without_breaking_existing_readers(spark, tmp_path):
    previous_df = StoredTable(spark, tmp_path).replace(spark.range(3))
    StoredTable(spark, tmp_path).replace(
        previous_df.select((F.col("id") + 5).alias("n")), run="second"
    )
    table = StoredTable(spark, tmp_path)
    assert collect_sorted(table.read().select("n")) == [(5,), (6,), (7,)]
    assert (table.version, table.notes, previous_df.count()) == (
        2,
        {"run": "second"},
        3,
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        StoredTable(spark, tmp_path).replace(failing_df)
    assert StoredTable(spark, tmp_path).read().count() == 3


def test_expire_deletes_only_superseded_folders_from_current_run(spark, tmp_path):
    def make_df(*days):
        return spark.createDataFrame([(day, 1) for day in days], "day date, n int")

    other_run_dir = tmp_path / "data/write=wanother"
    other_run_dir.mkdir(parents=True)
    table = DailyTable(spark, tmp_path, "day")
    table.replace(make_df(WEDNESDAY))
    table.replace(make_df(MONDAY, TUESDAY))
    table.replace_days(make_df(TUESDAY), [TUESDAY])
    table.expire()
    assert table.superseded_folders() == [str(other_run_dir)]
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 1)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_publish_keeps_one_version_and_preserves_unmanaged_files(spark, tmp_path):
    path = tmp_path / "numbers"
    publish(spark, str(path), spark.range(3).write.parquet)
    (path / "_notes.txt").write_text("somebody else's")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        publish(spark, str(path), failing_df.write.parquet)
    assert spark.sql(f"SELECT * FROM parquet.`{path}`").count() == 3
    publish(spark, str(path), spark.range(5).write.parquet)
    assert spark.sql(f"SELECT * FROM parquet.`{path}`").count() == 5
    assert (path / "_notes.txt").read_text() == "somebody else's"
    assert {part.parent for part in tmp_path.rglob("*.parquet")} == {path}


def test_publish_deletes_only_files_from_current_run(spark, tmp_path, monkeypatch):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path / "theirs"), spark.range(3).write.parquet)
    publish(spark, str(tmp_path / "ours"), spark.range(3).write.parquet)
    monkeypatch.setattr("aislewise.sources.published._OWN_EDITIONS", {})
    publish(spark, str(tmp_path / "ours"), spark.range(5).write.parquet)
    (archived_dir,) = (tmp_path / "_editions/ours").iterdir()
    assert spark.read.parquet(str(archived_dir)).count() == 3


def test_scratch_files_are_deleted_on_context_exit(spark):
    def first_file_exists(files):
        return Path(files[0].removeprefix("file://")).exists()

    with scratch_scope():
        with Workspace("numbers") as workspace:
            materialized_df = workspace.keep(spark.range(5))
            step_files = materialized_df.inputFiles()
            result_files = workspace.result(materialized_df).inputFiles()
        assert first_file_exists(result_files) and not first_file_exists(step_files)
    assert not first_file_exists(result_files)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_version_store_reads_latest_and_rejects_stale_writer(spark, tmp_path):
    stale_store = VersionStore(spark, tmp_path)
    for version in range(1, 11):
        VersionStore(spark, tmp_path).publish({"number": version})
        assert VersionStore(spark, tmp_path).record == {"number": version}
    with pytest.raises(FileExistsError):
        stale_store.publish({})


def test_replace_days_overwrites_only_target_partitions(spark, tmp_path):
    def make_df(*values):
        return spark.createDataFrame(list(values), "day date, n int")

    table = DailyTable(spark, tmp_path, "day")
    table.replace(make_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)))
    table.append(make_df((TUESDAY, 5), (None, 6)))
    monday_files = table.read_days([MONDAY]).inputFiles()

    table.replace_days(make_df((TUESDAY, 7)), [TUESDAY, WEDNESDAY])
    table = DailyTable(spark, tmp_path, "day")
    assert collect_sorted(table.read()) == sort_rows(
        [(MONDAY, 1), (TUESDAY, 7), (None, 4), (None, 6)]
    )
    assert table.read_days([MONDAY]).inputFiles() == monday_files
    assert (table.read_days([None]).count(), table.read_days([WEDNESDAY]).count()) == (
        2,
        0,
    )


def test_partition_is_compacted_after_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aislewise.sources.tables.FOLDERS_PER_DAY", 3)
    rows = [(TUESDAY, 0), *((MONDAY, n) for n in range(4))]
    table = DailyTable(spark, tmp_path, "day")
    for row in rows:
        table.append(spark.createDataFrame([row], "day date, n int"))
    assert (len(table.folders()), collect_sorted(table.read())) == (2, sort_rows(rows))


def test_upsert_keeps_one_row_per_key_and_compacts_only_large_deltas(spark, tmp_path):
    def make_df(values):
        return spark.createDataFrame(
            list(values.items()), "key long, value long"
        ).repartition(1)

    expected = {key: 0 for key in [None, *range(3000)]}
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(make_df(expected))
    base_dir = table.folders()[0]

    base_retained = []
    for batch_id, keys in enumerate(
        [[None, 1], [1, 5000], [], range(2000), [None, 2]], start=1
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(make_df(changes))
        expected |= changes
        assert collect_sorted(KeyedTable(spark, tmp_path, ["key"]).read()) == sort_rows(
            expected.items()
        )
        base_retained.append(base_dir in table.folders())
    assert base_retained == [True, True, True, True, False]


def test_corpus_round_trips_through_csv(spark, tmp_path):
    # Synthetic edge cases for CSV writers and readers.
    texts = [
        "",
        "",
        "a,b",
        '"',
        '""',
        'a "b" c',
        "a\\",
        '\\"',
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += [
        "a\n\n\nb",
        "clean_text",
        "# note",
        "null",
        "a  b",
        "a\x00b",
        "\x00",
        "x" * 100_000,
    ]
    names = spark.createDataFrame([(value,) for value in texts], "clean_text string")
    write_corpus(names.repartition(3), str(tmp_path / "corpus"))
    assert collect_sorted(
        read_corpus(spark, str(tmp_path / "corpus"))
    ) == collect_sorted(names)

    csv_texts = []
    for part in (tmp_path / "corpus").glob("*.csv"):
        with part.open(newline="") as csv_file:
            csv_texts += [row["clean_text"] for row in csv.DictReader(csv_file)]
    assert sorted(csv_texts) == sorted(texts)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(
        spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    ).as_uri()
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        name.startswith(f"{checkpoint_uri}/aislewise-numbers-") for name in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
