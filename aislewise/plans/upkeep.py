"""Maintenance jobs: publishing results for downstream consumers and purging deleted accounts."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.operators.catalog import filter_by_country, with_clean_name
from aislewise.operators.cohorts import deleted_accounts, engaged_users, searches_of
from aislewise.operators.funnel import user_base
from aislewise.operators.joins import lookup_join
from aislewise.operators.searches import search_log
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.loads import search_log_table
from aislewise.plans.study import Study
from aislewise.sources import files
from aislewise.sources.corpus import read_corpus, write_corpus
from aislewise.sources.inputs import InputTables
from aislewise.sources.published import publish
from aislewise.sources.scratch import Workspace, materialize, resolve_store_folder


def named_results_publish(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] = (STUDY_PERIOD.months()[0], STUDY_PERIOD),
    country_ids: Sequence[int] = (2, HOME_COUNTRY_ID),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the user base, cohort searches and corpus at fixed paths, and count changed rows.

    Each (period, country) pair produces one edition, which replaces the previous one. Writes the
    Parquet folders `user_base` and `cohort_searches` and the CSV folder `product_corpus` under
    `output_dir`.
    """
    inputs, output_dir = InputTables(spark, data_dir), resolve_store_folder(
        spark, output_dir
    )
    report_rows = []

    def publish_output(
        edition: int, name: str, write: Callable, read: Callable
    ) -> DataFrame:
        path = f"{output_dir}/{name}"
        report_rows.append(
            (edition, name, *_publish_and_compare(spark, path, write, read))
        )
        return read(path)

    for edition, (period, country_id) in enumerate(
        list(zip(periods, country_ids, strict=True)), 1
    ):
        base = user_base(inputs, period)
        base = publish_output(
            edition, "user_base", base.write.parquet, spark.read.parquet
        )
        searches = searches_of(engaged_users(base), inputs, period)
        publish_output(
            edition, "cohort_searches", searches.write.parquet, spark.read.parquet
        )
        export = partial(
            write_corpus,
            with_clean_name(filter_by_country(inputs["products"], country_id)),
        )
        publish_output(edition, "product_corpus", export, partial(read_corpus, spark))
    schema = (
        "edition int, output_name string, n_rows long, n_added long, n_removed long"
    )
    return spark.createDataFrame(report_rows, schema)


def _publish_and_compare(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    read: Callable[[str], DataFrame],
) -> tuple[int, int, int]:
    """Publish to `path` and return the total, added and removed row counts, duplicates included."""
    with Workspace("edition") as workspace:
        before = workspace.keep(read(path)) if files.exists(spark, path) else None
        publish(spark, path, write)
        after = read(path)
        signed = after.withColumn("sign", F.lit(1))
        if before is not None:
            signed = signed.unionByName(before.withColumn("sign", F.lit(-1)))
        change = F.col("change")
        return tuple(
            signed.groupBy(*after.columns)
            .agg(
                F.count_if(F.col("sign") > 0).alias("n_rows"),
                F.sum("sign").alias("change"),
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum(F.when(change > 0, change)).alias("n_added"),
                F.sum(F.when(change < 0, -change)).alias("n_removed"),
            )
            .fillna(0)
            .first()
        )


def deleted_accounts_purge(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Purge deleted accounts from the stored user base, search log and cohort searches.

    Missing tables are built first. Each table is then rewritten from its stored rows, with row
    counts per vertical taken before and after. Superseded versions from this run are deleted. Those
    from other runs are listed in a warning, and the purge is incomplete until they are deleted too.
    """
    inputs = InputTables(spark, data_dir)
    store_dir = resolve_store_folder(spark, store_dir)
    study = Study(inputs, period, store_dir)
    log_table = search_log_table(spark, store_dir, period)
    deleted_ids = deleted_accounts(inputs["app_users"])
    if not log_table.exists():
        # Only a freshly built log can replace the sources: an existing one may be stale or purged.
        study.use_log(log_table.replace(search_log(inputs, period)))
    if not study.table("cohort_searches").exists():
        study.build_cohort_searches()

    base_table = study.base_table()
    searches_table = study.table("cohort_searches")
    tables = {
        "user_base": base_table,
        "cohort_searches": searches_table,
        "search_log": log_table,
    }
    reports = []
    with Workspace("purge") as workspace:
        # Prevent a broadcast join: the files may look small, but the ID set grows with the accounts.
        deleted_ids = workspace.keep(deleted_ids).hint("shuffle_merge")
        for name, table in tables.items():
            counts_before = materialize(
                _counts_before_purge(table.read(), deleted_ids), "purge"
            )
            retained = lookup_join(
                table.read(), deleted_ids, ["user_id"], "left_anti", send_hash=False
            )
            # Searches derived from the user base stay in sync, since both drop the same users.
            was_current = table.notes.get("base_version") == base_table.version - 1
            lineage = {"base_version": base_table.version} if was_current else {}
            after = table.replace(
                retained.select(*table.read().columns), **table.notes | lineage
            )
            table.expire()
            reports.append(_purge_report(name, counts_before, after))
    if stale_folders := [
        folder for table in tables.values() for folder in table.superseded_folders()
    ]:
        warnings.warn(
            f"remove these folders of earlier runs to finish: {stale_folders}",
            stacklevel=2,
        )
    return materialize(reduce(DataFrame.union, reports), "purge")


def _counts_before_purge(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    deletion_markers = deleted_ids.withColumn("deleted_id", F.col("user_id"))
    return (
        df.join(deletion_markers, "user_id", "left")
        .groupBy("vertical", "deleted_id")
        .count()
        .groupBy("vertical")
        .agg(
            F.sum("count").alias("n_before"),
            F.count("deleted_id").alias("n_users_removed"),
        )
    )


def _purge_report(
    name: str, counts_before: DataFrame, retained: DataFrame
) -> DataFrame:
    counts_after = retained.groupBy("vertical").agg(F.count("*").alias("n_after"))
    count_cols = ("n_before", "n_after", "n_users_removed")
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy(F.lit(name).alias("output_name"), "vertical")
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in count_cols))
    )
