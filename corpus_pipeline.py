"""Turns raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir``
holds the tables ``labels`` and ``benchmark`` that some stages consult.  Every
stage but the last returns the columns it was given.  :func:`run` stores each
stage's result as Parquet in the cluster's shared folder, so a stage that fails
does not repeat the ones before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import bpe, decontamination, near_duplicates, quality_rules, secret_scan
from staylens.llm.queries import VOCABULARY
from staylens.sources.storage import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the fixed or the learned quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return near_duplicates.keep_representatives(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    items = decontamination.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.drop_contaminated(docs, items, own_answers=False)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", leave_out_benchmarks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
