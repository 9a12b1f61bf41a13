"""Streaming jobs, each of which incrementally updates one output table as files arrive.

Each ``stream_*(spark, data_dir, out_dir)`` function processes the files added since its last run and returns its
table. The matching ``build_*_job`` function returns a ``StreamingJob``, which can also run continuously.

Late data is always accepted, so there are no watermarks. State is kept in the output table itself, partitioned by
day or month. A micro-batch reads only the affected partitions and writes only the changed rows, so its cost does
not grow with the number of batches already processed.
"""
