"""The corpus pipeline: raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept, written as Parquet and read again, so that each
decision can be looked up. A run given the folder of one that broke off goes on behind its last
finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.contamination import find_contamination
from ledgerflow.llm.curve_packing import pack_along_curve
from ledgerflow.llm.frames import table
from ledgerflow.llm.near_copies import near_copy_groups
from ledgerflow.llm.queries import toxicity_model
from ledgerflow.llm.repeated_passages import remove_repeated_passages
from ledgerflow.llm.toxicity import with_toxicity
from ledgerflow.session import output_dir

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """Documents with their text replaced, where anything but white space is left of it."""
    changed = docs.where(F.col("text").isNull() | (F.col(text) == F.col("text")) | F.col(text).rlike(r"\S"))
    return changed.withColumn("text", F.when(F.col("text").isNotNull(), F.col(text))) \
        .withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    return with_toxicity(docs, toxicity_model(spark, sf_dir)).where("toxicity < 0.5").select(DOCUMENT)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-copy group; rows that repeat its id stay with it."""
    groups = near_copy_groups(docs, shingle=3, max_bits=2)
    first = groups.where("component_id is null or doc_id = component_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi").select(DOCUMENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents that were nothing else go."""
    return _with_text(remove_repeated_passages(docs), "kept_text")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; documents that were nothing else go."""
    return _with_text(find_contamination(docs, table(spark, sf_dir, "benchmark")), "clean_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_along_curve(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack),
]


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The output of a stage that was written to its end, if one of its attempts was."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    attempts = files.listStatus(path(folder)) if files.exists(path(folder)) else []
    done = (a.getPath().toString() for a in attempts if files.exists(path(a.getPath(), "_SUCCESS")))
    return next(done, None)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces.

    Stages are written below ``folder``, by default a new one. Those that an earlier run over the same
    documents finished there are read and not computed again. Each attempt at a stage has a folder of its
    own; one that broke off is left alone.
    """
    docs = table(spark, sf_dir, "documents")
    base = (folder or output_dir(spark, "corpus")).rstrip("/")
    for name, stage in STAGES:
        path = _finished(spark, f"{base}/{name}")
        if path is None:
            path = f"{base}/{name}/{uuid.uuid4().hex[:8]}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
