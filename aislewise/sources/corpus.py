"""Read and write the text corpus as CSV files, for training in Spark or with external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Standard CSV that round-trips text exactly, including whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each is kept small enough for one task.
ROWS_PER_FILE = 2_000_000


def write_corpus(names: DataFrame, folder: str) -> None:
    """Write the `clean_text` column to a new folder, with a header in each file."""
    writer = names.select("clean_text").write.options(**_CSV_OPTIONS)
    writer.options(quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_corpus`, restoring the empty strings that Spark reads as null."""
    reader = spark.read.schema("clean_text string").options(
        multiLine=True, **_CSV_OPTIONS
    )
    return reader.csv(folder).fillna("")
