"""The text operators applied to the ``documents`` table of a folder.

Every job takes ``(spark, folder)``, reads ``folder/documents.parquet`` whole and
returns a DataFrame with a row per document unless it says otherwise.  Vocabulary
files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets as secrets_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    collocations,
    exact_dedup,
    filter_audit,
    language_id,
    language_model,
    line_rules,
    mixing,
    packing,
    pseudonyms,
    repeated_passages,
    secret_scan,
    simhash,
    token_counts,
)
from contrail.workspace import checkpoint_root, is_finished

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
# Session setting with the secret key of the pseudonyms.
KEY_SETTING = "contrail.pseudonym.key"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training window."""
    return token_counts.count_tokens(_documents(spark, folder), _vocabulary(VOCABULARY))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences (a row per piece)."""
    pieces = packing.pack_documents(_documents(spark, folder), _vocabulary(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text quality figures of each document and whether it is kept."""
    return line_rules.assess_documents(_documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings found in each document, with a digest of the fixed patterns' spans."""
    found = secret_scan.scan_secrets(_documents(spark, folder), _vocabulary(RANKS))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(secret_scan.of_kind("secrets", k)).cast("bigint").alias(f"n_{k}") for k in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the three quarters that are not held out."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.fit_language_profiles(docs.where(~held_out))
    return language_id.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each document's text, and how many share it."""
    return exact_dedup.duplicate_texts(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    return mixing.mixed_words(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(_documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key: the session's setting, or a random one kept in the checkpoint folder.

    Whoever knows the key can restore the numbers.  It is part of query plans, so let
    ``spark.sql.redaction.string.regex`` match it where plans are logged.
    """
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    path = f"{checkpoint_root(spark)}/pseudonym-key"
    if not is_finished(spark, path):
        spark.createDataFrame([(secrets_.token_hex(32),)], "key string").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_documents(spark, folder), pseudonym_key(spark))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    left = repeated_passages.remove_repeated_passages(_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language in every order, with the good and toxic documents lost."""
    return filter_audit.audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, by a model of the documents that are not held out."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(_documents(spark, folder)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
