"""Batch jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

Jobs that persist tables or models accept a `store_dir`. If set, their outputs persist across runs
and other jobs reuse them; otherwise they use a scratch directory. Each job module has a companion
`*_sql` module with a reference implementation in plain DuckDB SQL, which the tests compare against.
"""
