"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut from its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def without(df: DataFrame, added: Iterable[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add under the same names."""
    taken = {name.lower() for name in added}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def schema_with(df: DataFrame, added: str) -> T.StructType:
    """The schema of ``df`` followed by the fields of the DDL text ``added``."""
    return T.StructType(list(df.schema.fields) + list(T.StructType.fromDDL(added).fields))


def parts_for(total_bytes: int, bytes_each: int, least: int = 48) -> int:
    """How many parts keep each under ``bytes_each``, but enough of them to occupy a cluster."""
    return max(least, -(-int(total_bytes or 0) // bytes_each))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task holds beside its input stays small."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)
    pa.default_memory_pool().release_unused()
