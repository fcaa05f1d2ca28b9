"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory with one ``<table>.parquet`` per input table. A query that runs a job
creates a new store in the shared scratch directory and returns the job's output. To persist that
output, call the job from ``hazeline.plans`` or ``hazeline.streaming`` with your own store.
"""
