"""Runnable jobs and reports.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and
returns a DataFrame. Plans that write output also take ``output_dir``, which defaults to a new
directory under the session's ``spark.checkpoint.dir``.
"""
