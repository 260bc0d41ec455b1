"""Prepares a document table for training: five stages, each written out.

``STAGES`` lists them in order.  A stage takes ``(spark, docs, tables_dir)``
and returns what it keeps; all but the last return the columns they got.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontamination, language_id, pieces, secrets, simhash
from ridelake.llm.texts import join_small
from ridelake.sinks.lineage import checkpoint_dir, cut_lineage, stored


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without a letter.

    The model learns from the labels in ``lang``; without any label it knows
    no language, and nothing is dropped."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.keep_identified(spark, docs, model)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a column that names each row by its place in the stored files, since
    ids may be missing or repeat; returns the column's name too.

    Rows that come from no file are stored first."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.withColumn(name, place), name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, that with the smallest id.

    Rows without an id come last among a group's rows.  Different texts with
    one id all stay."""
    docs, row = with_row_key(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = simhash.near_duplicates(spark, docs.select(order.alias("key"), "text"), id_col="key")
    copies = cut_lineage(groups.where("key != component_id").select(f"key.{row}"))
    return join_small(docs, copies, [row], "left_anti").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    docs, row = with_row_key(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return join_small(docs, cut_lineage(leaks.select(F.col("doc_id").alias(row)).distinct()), [row], "left_anti").drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets within the texts and keeps every document."""
    clean = secrets.redact(spark, docs, secrets.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, beside its id, language and source."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(rows, model_file, id_col="row").select("row.*", "ids")


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("sentencepiece", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is stored in the
    shared checkpoint folder and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
