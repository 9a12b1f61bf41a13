"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Most jobs just read their input tables and
call a transformation in the same module, which can be reused on any DataFrame with the same schema.
"""
