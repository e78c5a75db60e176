"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs write their tables under ``output_dir``, which defaults to a new scratch directory. When rerun
with the same directory, a batch job overwrites its results and a streaming job resumes.
"""
