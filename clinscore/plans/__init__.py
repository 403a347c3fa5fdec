"""End-to-end jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the workload's tables as ``<name>.parquet``. Jobs that
write (models, scored tables, stream sinks and checkpoints) write under the shared
folder named by the session's ``spark.checkpoint.dir``.
"""
