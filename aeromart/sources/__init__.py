"""Readers and writers for Parquet and CSV inputs, the warehouse directory, JDBC and scratch space."""
