"""Named reports and batch jobs built from the operators.

Each report has a DataFrame-level function (tables in, table out) and a
``*_job(spark, data_dir)`` function that reads the tables it needs from a data
folder and returns the result lazily. Reports that can be stated as SQL carry
that SQL as a constant next to the code; the tests run it on DuckDB over the
same Parquet files and compare.
"""
