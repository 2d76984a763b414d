"""Predefined corpus jobs that each apply one operator to a whole table and report on every row.

Jobs take ``(spark, folder)``, where the folder contains ``documents``, ``benchmark``, ``labels``
and ``embeddings`` as ``<table>.parquet``. Long outputs are returned as SHA-256 digests so that runs
can be compared cheaply; call the operators directly for the full texts, spans and ids.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from chronomart.llm.bpe import round_trip
from chronomart.llm.classifier_chain import ClassifierChain
from chronomart.llm.decontamination import find_contamination
from chronomart.llm.embedding_dedup import group_similar_vectors
from chronomart.llm.license_scan import scan_licenses
from chronomart.llm.license_templates import PHRASES
from chronomart.llm.near_dedup import group_near_duplicates
from chronomart.llm.pseudonyms import pseudonymise
from chronomart.llm.secret_scan import find_secrets
from chronomart.llm.substring_dedup import remove_duplicate_substrings
from chronomart.llm.token_counts import count_tokens
from chronomart.llm.toxicity import score_toxicity, train_toxicity_chain
from chronomart.llm.vocabulary import load_vocabulary

CONTEXT_TOKENS = 2048

# Categories of the public Jigsaw toxic comment dataset, from most to least frequent.
FINER_CATEGORIES = ("obscene", "insult", "severe_toxic", "identity_hate", "threat")

# Secret kinds that get their own count column in the report.
BASE_SECRETS = ("assign", "access", "hex")

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SETTING = "spark.chronomart.pseudonymSecret"
DEMO_KEY = "public key for trial runs"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = _sorted_distinct(array_compact("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _length(item_ids).alias("n_items"),
        _digest(array_join(item_ids, ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def build_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Train a classifier chain on ``labels``: ``junk`` (spam or low quality), then ``toxic``.

    Fine-grained categories, such as insults or threats, go in between if their columns exist.
    """
    labels = read_table(spark, folder, "labels").withColumn("junk", 1 - col("quality"))
    categories = [
        "junk",
        *(name for name in FINER_CATEGORIES if name in labels.columns),
        "toxic",
    ]
    return train_toxicity_chain(
        read_table(spark, folder, "documents"), labels, categories
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability for every labelled category, and whether it is toxic."""
    return score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_chain(spark, folder)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), load_vocabulary(tokenizer)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the result of substring deduplication per document, keeping first occurrences."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _length("spans").alias("n_spans"),
        _digest("kept").alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and its highest match weight.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the three ``PHRASES``.
    """
    phrase_labels = [template.label for template in PHRASES]
    base_matches = F.filter("matches", lambda match: match["label"].isin(phrase_labels))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _length(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(_sorted_distinct(base_matches["label"]), ",").alias("base_labels"),
        array_join(_sorted_distinct("matches.label"), ",").alias("labels"),
        coalesce(array_max("matches.weight"), lit(0.0)).alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document into token ids and decode it again."""
    return round_trip(
        read_table(spark, folder, "documents"), load_vocabulary(tokenizer)
    ).select(
        "doc_id",
        _length("ids").alias("n_tokens"),
        _digest(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts for ``BASE_SECRETS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(_length(filter_by_kind(kind)).alias(f"n_{kind}") for kind in BASE_SECRETS),
        _digest(_format_spans(filter_by_kind(*BASE_SECRETS))).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
    )


def pseudonymised_texts(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Return each document with its PII replaced, and the replaced spans as ``kind:start:end``.

    If neither ``key`` nor ``spark.chronomart.pseudonymSecret`` is set, the public demo key is used
    and anyone can reverse the pseudonyms.
    """
    key = key or spark.conf.get(PSEUDONYM_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SETTING} is not set; using a public key", stacklevel=2
        )
    return pseudonymise(read_table(spark, folder, "documents"), key or DEMO_KEY).select(
        "doc_id",
        "text",
        _length("spans").alias("n_replaced"),
        _format_spans("spans").alias("spans"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and whether it is the representative."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))


def _sorted_distinct(values: Column | str) -> Column:
    return sort_array(array_distinct(values))


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return array_join(formatted, ",")


def _length(values: Column | str) -> Column:
    return size(values).cast("long")


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)
