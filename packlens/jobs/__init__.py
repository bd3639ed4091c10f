"""Batch jobs. Each takes a SparkSession, its inputs and its output paths, and returns its result.

An input is either a path or an already loaded DataFrame.
"""
