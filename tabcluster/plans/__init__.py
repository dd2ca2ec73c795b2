"""Whole jobs and reports. Each public job is a function of ``(spark, data_dir)`` that reads the tables
under ``data_dir`` and returns a DataFrame; jobs that publish output write it under the shared folder.

Where a job's result can be stated in SQL, the module holds that statement as a constant named after what
it computes (DuckDB dialect, over the tables registered as views under their names); the tests compare
the job with it.
"""
