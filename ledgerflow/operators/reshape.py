"""Reshaping: flatten two-level headers, wide to long, and split combined labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct_headers(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace each struct column by its fields named ``<parent><sep><child>``.

    A null struct gives null for all of its fields.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                cols.append(F.col(field.name).getField(child.name).alias(f"{field.name}{sep}{child.name}"))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def unpivot_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                 variable: str, value: str) -> DataFrame:
    """Wide to long: one row per id row and value column; null cells are kept."""
    return df.unpivot(list(ids), list(values), variable, value)


def split_label(df: DataFrame, column: str, names: Sequence[str], sep: str = "_") -> DataFrame:
    """Split ``column`` at the literal ``sep`` into ``names`` and drop it; missing parts are null."""
    parts = F.split(F.col(column), re.escape(sep), len(names))
    out = df
    for i, name in enumerate(names):
        out = out.withColumn(name, F.get(parts, i))
    return out.drop(column)
