"""Predefined queries: functions of ``(spark, data_dir)`` that read the input tables and return a DataFrame.

Queries that run a job use a new store in the shared scratch space. To persist tables across runs, call the job
in ``casemart.plans`` or ``casemart.streaming`` with your own store.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
