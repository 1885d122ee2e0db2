"""Batch jobs and reports, with one package per domain.

Each package defines its jobs as functions that take DataFrames and storage paths, a ``queries``
module that runs them on a directory of input tables, and an ``sql`` module with equivalent
DuckDB reference queries for the tests.
"""
