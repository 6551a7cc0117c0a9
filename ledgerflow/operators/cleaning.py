"""Cleaning: fill missing values, strict drops, renames and masking.

Filling follows the spreadsheet habit of "fill every column": numeric columns
take the fill value (NaN counts as missing), text columns take it as text, and
other types (dates, booleans) keep their nulls. Column types never change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnknownColumnError(ValueError):
    """A column named by the caller is not in the table."""


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def filled_column(field: T.StructField, fill_value=0) -> Column:
    """The column of ``field`` with its missing values replaced, same type."""
    c = F.col(field.name)
    if _is_numeric(field.dataType):
        filler = F.lit(fill_value).cast(field.dataType)
        missing = c.isNull() | F.isnan(c) if _is_fractional(field.dataType) else c.isNull()
        return F.when(missing, filler).otherwise(c)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(c, F.lit(str(fill_value)))
    return c


def fill_missing(df: DataFrame, fill_value=0) -> DataFrame:
    """Replace null (and NaN) in numeric columns and null in text columns with ``fill_value``."""
    return df.select(*[filled_column(f, fill_value).alias(f.name) for f in df.schema.fields])


def drop_strict(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop columns, raising ``UnknownColumnError`` naming any that is not present."""
    names = [columns] if isinstance(columns, str) else list(columns)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise UnknownColumnError(f"cannot drop unknown column(s): {', '.join(missing)}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping, keeping column order; names not in the table are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def mask_where(df: DataFrame, condition: Column, target: str, value=None) -> DataFrame:
    """Set ``target`` to ``value`` where ``condition`` is true; a null condition leaves the cell."""
    dtype = df.schema[target].dataType
    replacement = F.lit(value).cast(dtype)
    return df.withColumn(target, F.when(condition, replacement).otherwise(F.col(target)))


def clean_table(df: DataFrame, fill_value=0, drop_col: str | Sequence[str] | None = None) -> DataFrame:
    """Fill missing values, then drop ``drop_col`` strictly (an unknown name fails)."""
    filled = fill_missing(df, fill_value)
    return drop_strict(filled, drop_col) if drop_col else filled
