"""Batch jobs: loads, data-quality checks, corrections, reports and analyses.

Each `x_sql` module is a DuckDB SQL reference implementation of module `x`; the tests compare both.
"""
