"""Jobs: each reads the landed tables from a folder and returns (and where stated writes) a table.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed tables
as ``<name>.parquet``; optional keyword arguments carry the run parameters.
"""
