"""Intermediate results of the load and its reports, for tracing an unexpected value back to the source rows.

Each query runs the pipeline up to a given step, using the same functions as the ETL job.
"""
