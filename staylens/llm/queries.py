"""The corpus operators over a folder of tables, one result table each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe, decontamination, fill_in_middle, near_duplicates, quality_model, quality_rules, repeated_text, secret_scan, sharding, toxicity, warc
from staylens.sources.storage import shared_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, and the spans of all kinds."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(basic))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is never learned from, to measure the model on."""
    remainder = "crc32(cast(doc_id as string)) % 3"
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(docs, _table(spark, data_dir, "labels"), usable=f"{remainder} != 1")
    return scored.select(
        "doc_id",
        F.expr(f"{remainder} = 1").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are likelier toxic than not, with their expected severity grade (0 to 3)."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_severity(docs, _table(spark, data_dir, "labels")).where("toxic >= 0.5").select("doc_id", "severity", "toxic")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the fixed and the learned quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs, _table(spark, data_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]
    return judged.select(*columns)


def shards(spark: SparkSession, data_dir: str, count: int = 40) -> DataFrame:
    """Every document's place in ``count`` shards of nearly equal bytes; equal texts share a shard."""
    dealt = sharding.assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), count)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives in a new folder of the shared storage, and list the records read back."""
    path = f"{shared_dir(spark)}/web-archives-{uuid.uuid4()}"
    warc.write_archives(warc.mark_revisits(_table(spark, data_dir, "pages")), path)
    return warc.read_archives(spark, path, payloads=False).drop("payload", "target_uri")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    items = decontamination.split_items(_table(spark, data_dir, "benchmark"))
    return decontamination.find_contaminated(_table(spark, data_dir, "documents"), items, own_answers=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct five-word runs and the group of near duplicates it belongs to."""
    return near_duplicates.join_near_duplicates(_table(spark, data_dir, "documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of the rest."""
    cleaned = repeated_text.drop_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling gaps, with digests of what is written and of the text rebuilt from it."""
    moved = fill_in_middle.rearrange(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("rearranged"), F.col("form"))
    return moved.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("rearranged").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
