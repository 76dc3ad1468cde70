"""The five workloads, each built from this package's operators and models.

In every workload, ``queries`` contains functions of ``(spark, data_dir)`` that each run one query on
the stored tables, ``jobs`` contains the pipelines that write results to an output folder, and ``sql``
contains DuckDB equivalents of the exact queries, which the tests use as a reference.
"""
