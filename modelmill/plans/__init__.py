"""Predefined queries over a directory of input tables (see ``sources.tables``).

Each takes a SparkSession and that directory and returns a DataFrame. Queries that write tables also take
``results_dir``: rerunning with the same directory overwrites a batch job's tables and resumes a streaming or
incremental job. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
