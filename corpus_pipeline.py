"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All
stages but the last preserve their input columns, regardless of name. Rows with null or empty text
or a null id pass through. Near-deduplication keeps or drops rows with the same id together. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from chronomart.llm.bpe import round_trip
from chronomart.llm.decontamination import remove_contaminated
from chronomart.llm.near_dedup import drop_near_duplicates
from chronomart.llm.queries import read_table, build_toxicity_chain
from chronomart.llm.secret_scan import redact_secrets
from chronomart.llm.shards import checkpoint_rows
from chronomart.llm.toxicity import remove_toxic
from chronomart.llm.vocabulary import load_vocabulary


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return remove_toxic(docs, build_toxicity_chain(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``, if present, for redacted rows."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` count and ``decoded`` text."""
    tokenized_df = round_trip(docs, load_vocabulary())
    return tokenized_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs
