"""Load the delivery app's raw tables and validate their schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import FOOD_COUNTERS, FUNNEL_STEPS, QC_COUNTERS
from aislewise.functions.times import timestamp_ntz_literal
from aislewise.sources import files

Tables = Mapping[str, DataFrame]

_VISIT_COLUMNS = {"visitor_id": "string", "visit_id": "bigint", "platform": "string"}

SCHEMAS = {
    "funnel_sessions": {
        "session_date": "date",
        **_VISIT_COLUMNS,
        "user_id": "string",
        "country": "string",
        "vertical": "string",
        "tribe": "string",
        **dict.fromkeys(FUNNEL_STEPS, "int"),
        "loaded_at": "timestamp_ntz",
    },
    "web_sessions": {
        "session_date": "date",
        **_VISIT_COLUMNS,
        "export_id": "string",
        "user_id": "string",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    "menu_searches": {
        "search_ts": "timestamp_ntz",
        **_VISIT_COLUMNS,
        "user_id": "string",
        "shop_id": "bigint",
        "search_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    "nested_searches": {
        "search_date": "date",
        **_VISIT_COLUMNS,
        "vertical": "string",
        "search_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    "partner_snapshots": {
        "shop_id": "bigint",
        "snapshot_date": "date",
        "business_name": "string",
    },
    "app_users": {
        "user_id": "bigint",
        "customer_id": "bigint",
        "registered_date": "date",
        "is_deleted": "boolean",
    },
    "customer_orders": {
        "user_id": "bigint",
        "order_id": "bigint",
        "ordered_at": "timestamp_ntz",
        "order_date": "date",
        "business_type_id": "bigint",
        **dict.fromkeys(FOOD_COUNTERS + QC_COUNTERS, "int"),
        "loaded_at": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "country_id": "bigint",
        "product_name": "string",
        "category_path": "string",
        "loaded_at": "timestamp_ntz",
    },
    "word_vectors": {"word": "string", "vector": "array<float>"},
    "countries": {"country_id": "bigint", "country": "string"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against `SCHEMAS[name]` and drop any extra columns."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in SCHEMAS[name].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(*SCHEMAS[name])


class InputTables(Mapping[str, DataFrame]):
    """The raw tables in one folder, each a Parquet file or folder named `<name>.parquet`.

    Tables are loaded and validated lazily, on first access.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self.spark.read.parquet(self._path(name)), name
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def open(self, *names: str) -> dict[str, DataFrame]:
        """Eagerly open and validate the named tables, so that a job can fail before it writes."""
        return {name: self[name] for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(self[name].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if files.is_file(self.spark, path):
            # A streaming file source needs a folder or a glob, so match a single file with a glob.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.parquet(path).selectExpr(*SCHEMAS[name])

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"


def filter_by_load_time(
    tables: Tables, since: datetime | None, until: datetime | None
) -> dict[str, DataFrame]:
    """Filter each table to `since <= loaded_at < until`; None leaves that side unbounded.

    Tables without a `loaded_at` column are returned unfiltered.
    """
    in_range = F.lit(True)
    if since is not None:
        in_range &= F.col("loaded_at") >= timestamp_ntz_literal(since)
    if until is not None:
        in_range &= F.col("loaded_at") < timestamp_ntz_literal(until)
    return {
        name: df.filter(in_range) if "loaded_at" in df.columns else df
        for name, df in tables.items()
    }


def get_latest_load_time(tables: Tables) -> datetime | None:
    """Return the latest `loaded_at` across the tables, or None if they have no rows."""
    load_times = [
        df.select("loaded_at") for df in tables.values() if "loaded_at" in df.columns
    ]
    return reduce(DataFrame.union, load_times).agg(F.max("loaded_at")).first()[0]
