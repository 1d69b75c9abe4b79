"""Predefined queries. Each takes a SparkSession and a directory of input tables, runs a job and returns its result.

Job output is written under ``spark.readflow.output.dir``, and the reference index under ``spark.readflow.index.dir``.
Both default to the session's scratch directory.
"""
