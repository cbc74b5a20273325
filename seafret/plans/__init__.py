"""Batch jobs.

Every public function in these modules is a job: it takes a SparkSession and the directory of input
tables, and returns a DataFrame. Jobs that write tables also take ``out_dir``. Rerunning a job with
the same ``out_dir`` overwrites or resumes its output; without ``out_dir``, the job writes to a new
directory under ``spark.checkpoint.dir``.
"""
