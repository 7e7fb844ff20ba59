"""The corpus pipeline: landed documents to mixed, tokenised training data.

Documents that the quality classifier rejects go, one document of each group
of near-duplicates stays, documents contaminated by benchmark text go, the
rest is mixed to the sources' target weights and written as token ids.  Each
stage's result is a Parquet table in the shared folder, from which the next
one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import shared_dir
from tracklake.llm import decontamination, mixing, quality_model, simhash, tables, token_planes
from tracklake.sinks.staging import stage


def _key(docs: DataFrame) -> DataFrame:
    """Put a document's columns aside in ``_row`` and name it by ``_key``.

    The key is the id with hashes of the text and of the whole row, so
    repeated or missing ids don't confuse documents, and only rows that are
    equal throughout share a key.  Documents with an id sort first.
    """
    # Spark can't hash maps.
    columns = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    key = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.xxhash64("text"), F.xxhash64(*columns))
    return docs.select(key.alias("_key"), "text", F.struct("*").alias("_row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the labels, rejects.

    Null and empty texts are scored like any other; repeated rows share a fate.
    """
    rules = quality_model.train(docs, tables.table(spark, sf_dir, "labels"))
    scored = quality_model.score_texts(docs.select(F.struct("*").alias("_row"), "text"), rules)
    return scored.where("score >= 0.5").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of repeated rows one stays.  All null and empty texts are one group.
    """
    keyed = _key(docs)
    groups = simhash.near_duplicates(keyed, "_key")
    first = groups.where("_key = component_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark text makes up too much of.

    Null and empty texts have no benchmark text and stay.
    """
    keyed = _key(docs)
    found = decontamination.overlaps(keyed, tables.table(spark, sf_dir, "benchmark"), "_key")
    hit = found.where(decontamination.is_contaminated()).select("_key")
    return keyed.join(hit, "_key", "left_anti").select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their weights."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return a digest per document."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    return token_planes.tokens_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], tables.VOCABULARY))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the last one's result."""
    docs = tables.table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
