"""Batch jobs and reports, grouped by domain.

Each subpackage contains functions over DataFrames and tables, a ``queries`` module that runs them on a
dataset directory, and a ``sql`` directory with the equivalent queries in plain SQL.
"""
