"""Named queries of the form ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is read-only and contains one ``NAME.parquet`` per input table. A query that runs a job
assigns it a new directory under ``spark.checkpoint.dir`` and returns the job's output.
"""
