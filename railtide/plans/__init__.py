"""Named jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write tables, models or auxiliary files also take ``work_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Rerunning with the same ``work_dir`` resumes from its saved state.
"""
