"""tallyframe: Spark batch and streaming jobs over raw delimited text, logs and XML records.

Readers turn headerless line files into typed tables with a validation
status; the plans count, total, average, rank, join, classify and keep
current keyed state with built-in Spark SQL operators; the sinks write
sorted or routed text reports and parquet tables.
"""
