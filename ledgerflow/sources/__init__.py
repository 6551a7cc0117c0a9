"""Readers: order tables, raw uploads, workbooks and JDBC."""
