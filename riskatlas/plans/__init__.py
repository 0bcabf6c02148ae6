"""Jobs: each reads a data folder, runs operators and returns (or writes) a table.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per input table.
"""
