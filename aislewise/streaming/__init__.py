"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes `(spark, data_dir)`, processes all new files, and returns its output table. When
rerun with the same `store_dir`, it resumes from its checkpoint.

Data can arrive arbitrarily late and must still be counted, so no job uses a watermark. State that
is bounded by a period or by the number of users is kept in Spark's state store or a keyed table.
Jobs over all dates keep their state in date-partitioned tables, and each micro-batch reads only the
affected partitions.
"""
