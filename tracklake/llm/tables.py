"""The training-data operators applied to the landed tables of a folder.

Every function takes (spark, folder), works on whole tables and whole texts,
and returns one row per document or page with figures that let two runs, or
two implementations, be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import shared_dir
from tracklake.llm import chat_format, collocations, decontamination, mixing, page_text, quality_model, quality_rules
from tracklake.llm import recurrent_lm, secret_tags, sharding, simhash, source_divergence, token_planes
from tracklake.sinks.staging import stage

#: File of the byte-level vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the written token table."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_planes.tokens_table(table(spark, folder, "documents"), path, vocabulary)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target."""
    plan = mixing.mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules per document."""
    rows = quality_rules.ledger(table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejects("base").alias("base_failed"), (~quality_rules.rejects("v1")).alias("kept"), "failed",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in benchmark items."""
    found = decontamination.overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed page."""
    found = page_text.extract(table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what reads back from them."""
    formatted = stage(chat_format.format_conversations(turns), "formatted-conversations")
    read = formatted.select(
        "conv_id", "formatted",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_format.read_loss(F.col("formatted"), F.col("loss")), "").alias("trained"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document."""
    docs = table(spark, folder, "documents")
    return secret_tags.find_secrets(docs, secret_tags.train(docs))


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """True for the documents kept out of training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_model.train(docs, table(spark, folder, "labels").where(~held_out(3, 1)))
    return quality_model.score_texts(docs, rules).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them."""
    scored = recurrent_lm.score_texts(table(spark, folder, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight shards of nearly equal bytes."""
    placed = sharding.shard_texts(table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary differences between the sources of each language."""
    return source_divergence.divergence(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases of two to four words."""
    return collocations.mine(table(spark, folder, "documents"))
