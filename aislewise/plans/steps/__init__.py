"""Intermediate steps of the larger jobs, exposed as standalone jobs.

Use them to inspect the rows at each stage when debugging a metric. They run the same operators
as the larger jobs, over the same full tables.
"""
