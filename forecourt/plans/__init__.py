"""Batch jobs and queries, organised by subject area.

Each module exposes up to three kinds of function:

* transformations, which take DataFrames and return a DataFrame;
* jobs, named ``run_*``, which read from an input path and write to an output path;
* named queries, which take ``(spark, data_dir)`` and run against the tables in a data directory.

A ``<query>.sql`` file next to a module contains the equivalent query in plain SQL.
"""
