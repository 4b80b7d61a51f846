"""Text corpus preprocessing for language model training.

Each operator is a function over DataFrames. `jobs` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
