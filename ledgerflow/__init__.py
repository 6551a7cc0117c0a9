"""ledgerflow: sales analytics and ETL jobs written on Spark DataFrames.

Sub-packages:

* ``sources``   readers for order tables, raw uploads (CSV, JSON, workbooks) and JDBC
* ``sinks``     writers: CSV, JSON, Parquet, dated and partitioned folders, workbooks
* ``functions`` column expressions shared by the jobs (money ratios, strict casts)
* ``operators`` table-to-table building blocks (cleaning, grouping, ranking, layout)
* ``plans``     the named reports and batch jobs built from the operators
* ``streaming`` the order-feed file stream and its batch replay
"""

__all__ = ["session"]
