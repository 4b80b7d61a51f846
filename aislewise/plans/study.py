"""Jobs for the non-converter study of users who browsed groceries without buying, and their searches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import USER_BASE_KEY, PLATFORM_BY_EXPORT
from aislewise.operators.cohorts import engaged_users, non_converter_counts, searches_of
from aislewise.operators.funnel import BASE_TABLES, user_base
from aislewise.operators.searches import search_log, session_countries
from aislewise.period import STUDY_PERIOD, Period
from aislewise.sources.inputs import InputTables, get_latest_load_time
from aislewise.sources.scratch import materialize, resolve_store_folder
from aislewise.sources.tables import KeyedTable, StoredTable


def watermark_metadata(watermark: datetime | None) -> dict[str, str | None]:
    """Build the metadata for a table that includes all rows loaded before `watermark`."""
    return {"merged_until": watermark and watermark.isoformat()}


def merged_until(table: StoredTable) -> datetime | None:
    """Return the table's watermark (see `watermark_metadata`), where incremental loads resume."""
    watermark = table.notes.get("merged_until")
    return datetime.fromisoformat(watermark) if watermark else None


class Study:
    """Builds and reads the user base, report and cohort searches for one period.

    Tables are stored under `<store_dir>/study/<period>/` to keep periods isolated. Read methods
    use the stored tables when available and otherwise compute results from the inputs.
    """

    def __init__(
        self, inputs: InputTables, period: Period, store_dir: str | None = None
    ) -> None:
        self.spark = inputs.spark
        self.tables = inputs.open(*BASE_TABLES)
        self.period = period
        self._store_dir = store_dir
        self._is_lasting = bool(store_dir)
        self._log: DataFrame | None = None

    def use_log(self, log: DataFrame) -> None:
        """Read searches from `log`, a materialized `search_log` for the same tables and period."""
        self._log = log

    def share_log(self) -> None:
        """Materialize the search log to avoid repeating its joins if the user base isn't stored."""
        if not self._has_base():
            self.use_log(
                materialize(search_log(self.tables, self.period), "search-log")
            )

    def path(self, name: str) -> str:
        """Return the storage path of the table or model `name`."""
        self._store_dir = resolve_store_folder(self.spark, self._store_dir)
        return f"{self._store_dir}/study/{self.period.label}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to a table downstream of the user base."""
        return StoredTable(self.spark, self.path(name))

    def base_table(self) -> KeyedTable:
        """Return a handle to the user base table."""
        return KeyedTable(self.spark, self.path("user_base"), USER_BASE_KEY)

    def base(self) -> DataFrame:
        """Return the user base, with one row per grocery-browsing user, country and vertical."""
        return self.base_table().read() if self._has_base() else self._derived_base

    def stored_base(self) -> DataFrame:
        """Read the stored user base, building it first if it doesn't exist."""
        return self.base_table().read() if self._has_base() else self.build_base()

    def cohort(self) -> DataFrame:
        """Return the ids of the engaged non-converting users."""
        return engaged_users(self.base())

    def cohort_searches(self) -> DataFrame:
        """Return all searches made by the cohort."""
        if self._is_current("cohort_searches"):
            return self.table("cohort_searches").read()
        return searches_of(self.cohort(), self.tables, self.period, log=self._log)

    def build_base(self) -> DataFrame:
        """Rebuild and overwrite the user base, which makes its downstream tables stale.

        In a persistent store, also record a load watermark for incremental merges to resume from.
        """
        metadata = watermark_metadata(
            get_latest_load_time(self.tables) if self._is_lasting else None
        )
        return self.base_table().replace(self._derived_base, **metadata)

    def build_report(self) -> DataFrame:
        """Rebuild and overwrite the report from the stored user base."""
        return self._store(
            "interaction_report", non_converter_counts(self.stored_base())
        )

    def build_cohort_searches(self) -> DataFrame:
        """Rebuild and overwrite the cohort searches, using the cohort from the stored user base."""
        cohort = engaged_users(self.stored_base())
        searches = searches_of(
            cohort, self.tables, self.period, PLATFORM_BY_EXPORT, self._log
        )
        return self._store("cohort_searches", searches)

    def complete(self) -> None:
        """Build any of the three tables that are missing or stale."""
        if not self._is_current("interaction_report"):
            self.build_report()
        if not self._is_current("cohort_searches"):
            self.build_cohort_searches()

    @cached_property
    def _derived_base(self) -> DataFrame:
        return user_base(self.tables, self.period, self._log)

    def _has_base(self) -> bool:
        return self._store_dir is not None and self.base_table().exists()

    def _is_current(self, name: str) -> bool:
        if not self._has_base():
            return False
        return self.table(name).notes.get("base_version") == self.base_table().version

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df, base_version=self.base_table().version)


def unified_searches(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Union in-shop and vertical-wide searches, with their session, user, vertical and text."""
    return search_log(InputTables(spark, data_dir), period)


def session_headers(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    platforms: Mapping[str, str] = PLATFORM_BY_EXPORT,
) -> DataFrame:
    """Return one row per web session, with its export feed's platform and a single country."""
    return session_countries(
        InputTables(spark, data_dir)["web_sessions"], period, platforms
    )


def user_base_build(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Write funnel flags, order flags and segment per grocery-browsing user, country and vertical."""
    return Study(InputTables(spark, data_dir), period, store_dir).build_base()


def interaction_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Count non-converting users by segment and product interaction flag."""
    return non_converter_counts(
        Study(InputTables(spark, data_dir), period, store_dir).stored_base()
    )


def engaged_cohort(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return users with a product interaction but no cart in a grocery vertical, and no QC order."""
    return Study(InputTables(spark, data_dir), period, store_dir).cohort()


def cohort_searches_build(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all searches by engaged non-converting users, with their country and vertical."""
    return Study(
        InputTables(spark, data_dir), period, store_dir
    ).build_cohort_searches()


def browse_study_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Run or resume the full study, and return row and user counts for its three tables."""
    study = Study(InputTables(spark, data_dir), period, store_dir)
    study.complete()
    distinct_users = F.count_distinct("user_id")
    summed_users = F.zeroifnull(F.sum("n_users"))
    outputs = [
        ("user_base", study.base(), distinct_users),
        ("interaction_report", study.table("interaction_report").read(), summed_users),
        ("cohort_searches", study.cohort_searches(), distinct_users),
    ]
    n_rows = F.count("*").alias("n_rows")
    summaries = [
        df.agg(F.lit(name).alias("output_name"), n_rows, n_users.alias("n_users"))
        for name, df, n_users in outputs
    ]
    return reduce(DataFrame.unionByName, summaries)
