"""Batch reports and jobs. Each subpackage exports functions that take `(spark, data_dir)`."""
