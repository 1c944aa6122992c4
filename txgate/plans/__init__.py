"""Batch jobs. Jobs that take (spark, data_dir) read the Parquet tables in `data_dir`."""
