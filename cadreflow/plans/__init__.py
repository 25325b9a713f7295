"""Batch jobs for exports, audits, table maintenance and reports.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module. The jobs
never use these queries; the tests compare the results of the two implementations.
"""
