"""Writers: CSV, JSON, Parquet, dated and partitioned folders, single-file reports, workbooks."""
