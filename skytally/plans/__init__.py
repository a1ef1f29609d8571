"""Batch jobs, grouped by subject area.

Each job is a DataFrame transformation. Its ``run_<job>(spark, data_dir)`` entry point applies it
to the tables in a data directory and forwards any ``options``; jobs that write output also take an
``output_dir``. Each subject area's ``sql`` module provides the equivalent plain SQL, which the
tests use as a reference.
"""
