"""Housing data jobs.

A job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write datasets accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each module defines
its DataFrame transformations above the jobs that use them.
"""
