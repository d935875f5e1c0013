"""Prepare a document corpus for language-model training, stage by stage.

Documents in an unknown language go; one of each group of near-duplicates
stays; secrets are masked; domains are mixed to their target weights; and what
remains is packed into training sequences. Every stage writes its result as
Parquet in the shared checkpoint folder, and the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.llm.language import UNKNOWN, fit_languages, held_out, predicted_language
from cartsight.llm.mixing import TARGETS, copies, labelled_domains, mixing_rates
from cartsight.llm.packing import pack_documents
from cartsight.llm.secret_scan import mask_secrets
from cartsight.llm.simhash import simhash_groups
from cartsight.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key() -> Column:
    """Tells rows apart by id and text, as ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which no language can be told: null texts and texts without a letter.

    The classifiers learn from the documents that come with a language. If none does, all with a letter stay.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    return docs.where(predicted_language(model, F.col("text"))["lang"] != UNKNOWN).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group; of repeated rows, one stays.

    Null ids come last, and different texts that share an id are documents of their own.
    """
    docs = docs.select(*COLUMNS, _row_key().alias("key"))
    groups = simhash_groups(docs.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = docs.select("key", "doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("key"))
    return docs.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as its mixing rate says: mostly once, and toxic ones never.

    Documents without an id have no label, and are used like any other.
    """
    docs = docs.select(*COLUMNS, _row_key().alias("key"))
    labelled = labelled_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    labelled = docs.select("doc_id", "key").join(labelled, "doc_id").select(F.col("key").alias("doc_id"), "domain")
    rates = mixing_rates(docs.select(F.col("key").alias("doc_id"), "text"), labelled, TARGETS)
    rates = rates.select(F.col("doc_id").alias("key"), copies(F.col("rate")).alias("times"))
    rates = rates.groupBy("key").agg(F.max("times").alias("times")).where("times > 0")
    used = docs.join(rates, "key")
    return used.withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all tokens out in training sequences, token ids included."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
