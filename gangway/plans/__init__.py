"""Batch jobs, grouped by stage of the workflow.

A job takes a SparkSession and the input data directory and returns a DataFrame. If a job can be
expressed in plain SQL, the equivalent query is stored next to it in a file of the same name.
"""
