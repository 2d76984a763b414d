"""Toxicity filtering with a classifier chain.

The chain is trained on a bounded sample of the labelled documents, then scores the full text of
every document map-side, without a shuffle. Long documents are split into passages and take the
maximum score per category, so benign text cannot dilute toxic content. The last category determines
whether a document is toxic.

A text without words scores 0 in every category. Every input row is scored, even if its id is null
or duplicated. If there are no labelled examples, no documents are filtered out.
"""

from collections.abc import Sequence
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, broadcast, col, size, xxhash64

from chronomart.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from chronomart.llm.classifier_chain import (
    FEATURE_BITS,
    THRESHOLD,
    ClassifierChain,
    ValidationMetrics,
    LinearModel,
    TermFrequencies,
    fit_chain,
)
from chronomart.llm.shards import (
    arrow_schema,
    to_record_batch,
    map_batches,
    map_texts,
    checkpoint_rows,
    unpack_passthrough_columns,
)
from chronomart.llm.words import ALPHANUMERIC, Words, split_words

# Training sample limits: document count, and distinct words summed over documents (8 bytes each).
MAX_EXAMPLES = 30_000
MAX_EXAMPLE_WORDS = 8_000_000

FOLDS = 4
PASSAGE_WORDS = 256

# Longer words also emit a prefix of this length, so that inflected forms share a stem feature.
STEM_BYTES = 5


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_example_words: int = MAX_EXAMPLE_WORDS,
    folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain on the 0/1 ``categories`` columns of ``labels``; list the overall label last.

    Whole documents are sampled by hash, so the sample is deterministic. Null labels are treated as
    unknown. Texts are deduplicated, and conflicting labels resolve to 1.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    doc_labels = labels.select(
        "doc_id", *(col(name).cast("double") for name in categories)
    )
    doc_labels = doc_labels.toDF("doc_id", *label_cols).dropna(
        how="all", subset=label_cols
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(*label_aggs)
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    def extract_features(texts):
        term_freqs = _compute_term_frequencies(_words(texts))
        records = pa.StructArray.from_arrays(
            [term_freqs.features, term_freqs.rates], ["feature", "rate"]
        )
        return [build_list_array(records, term_freqs.offsets)]

    labelled_docs = labelled_docs.withColumn("lot", xxhash64("text"))
    schema_ddl = "words array<struct<feature int, rate float>>"
    examples = unpack_passthrough_columns(
        map_texts(labelled_docs, extract_features, schema_ddl, ["lot", *label_cols])
    )
    examples = checkpoint_rows(
        examples.groupBy("lot").agg(any_value("words").alias("words"), *label_aggs)
    )

    sizes = (
        examples.select("lot", size("words"))
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    sampled_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes[1].to_numpy()) <= max_example_words
    ]
    if not len(sampled_hashes):
        empty_term_freqs = _compute_term_frequencies(_words(pa.array([], pa.string())))
        return fit_chain(
            empty_term_freqs, dict.fromkeys(categories, np.empty(0)), folds
        )
    sample = examples.filter(col("lot") <= int(sampled_hashes[-1]))
    sorted_sample = sample.repartition(1).sortWithinPartitions("lot")
    return _fit_on_executor(
        sorted_sample.select("words", *label_cols), categories, folds
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per category, and the ``toxic`` flag."""
    return unpack_passthrough_columns(
        _score_documents(docs, chain, threshold, ["doc_id"])
    )


def remove_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows of ``docs`` classified as toxic, leaving the rest unchanged."""
    return (
        _score_documents(docs, chain, threshold, ["*"])
        .filter(~col("toxic"))
        .select("row.*")
    )


def _fit_on_executor(
    sample: DataFrame, categories: Sequence[str], folds: int
) -> ClassifierChain:
    """Fit the chain on an executor, so the driver collects the weights rather than the sample."""
    schema_ddl = (
        "features array<long>, word_weights array<double>, input_weights array<double>, "
        "precision double, recall double"
    )
    schema = arrow_schema(schema_ddl)

    def to_numpy_columns(batch):
        term_freqs, *labels = batch.columns
        arrays = (*term_freqs.flatten().flatten(), term_freqs.value_lengths(), *labels)
        return [array.to_numpy(zero_copy_only=False) for array in arrays]

    def fit_partition(batches):
        features, rates, sizes, *labels = map(
            np.concatenate, zip(*map(to_numpy_columns, batches))
        )
        term_freqs = TermFrequencies(features, rates, lengths_to_offsets(sizes))
        chain = fit_chain(term_freqs, dict(zip(categories, labels)), folds)
        for category in categories:
            values = *astuple(chain.models[category]), *astuple(
                chain.held_out[category]
            )
            yield to_record_batch([[value] for value in values], schema)

    models, validation_metrics = {}, {}
    for category, row in zip(
        categories,
        map_batches(sample, fit_partition, schema_ddl).collect(),
        strict=True,
    ):
        weights = np.array(row.word_weights), np.array(row.input_weights)
        models[category] = LinearModel(np.array(row.features, np.int64), *weights)
        validation_metrics[category] = ValidationMetrics(row.precision, row.recall)
    return ClassifierChain(models, validation_metrics)


def _score_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    def score_texts(texts):
        words = _words(texts)
        passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        rows = lengths_to_parent_indices(passage_counts)
        starts = (
            words.offsets[rows]
            + concat_ranges(0, passage_counts)
            * words.counts[rows]
            // passage_counts[rows]
        )
        term_freqs = _compute_term_frequencies(
            replace(words, offsets=np.append(starts, len(words.ids)))
        )
        first_passages = lengths_to_offsets(passage_counts)[:-1]
        has_words = words.counts > 0
        return [
            np.maximum.reduceat(scores, first_passages) * has_words
            for scores in chain.predict(term_freqs)
        ]

    score_cols = [f"`p_{category}`" for category in chain.models]
    scored_docs = map_texts(
        docs,
        score_texts,
        ", ".join(f"{name} double" for name in score_cols),
        passthrough_cols,
    )
    return scored_docs.withColumn("toxic", col(score_cols[-1]) >= threshold)


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, fold_case=False)


def _compute_term_frequencies(words: Words) -> TermFrequencies:
    """Compute hashed term frequencies per ``PASSAGE_WORDS`` words.

    Frequencies are damped in short texts, where a single word is weak evidence. Each word emits
    features for its lowercase form, its stem and its style (all caps and the following character).
    """

    def hash_features(forms: pa.Array, salt: int) -> np.ndarray:
        hashes = replace(words, vocabulary=forms).vocabulary_hashes().view(np.int64)
        return ((hashes + salt) & mask)[words.ids]

    mask = 2**FEATURE_BITS - 1
    surface_forms = words.vocabulary.view(pa.string())
    lowercase = pc.utf8_lower(surface_forms).view(pa.binary())
    has_stem = (pc.binary_length(lowercase).to_numpy() > STEM_BYTES)[words.ids]
    is_uppercase = pc.utf8_is_upper(surface_forms).to_numpy(zero_copy_only=False)[
        words.ids
    ]
    styles = 256 * is_uppercase + words.followers
    row_bits = lengths_to_parent_indices(words.counts) << FEATURE_BITS
    occurrences = (
        row_bits | hash_features(lowercase, 0),
        (row_bits | hash_features(pc.binary_slice(lowercase, 0, STEM_BYTES), 1))[
            has_stem
        ],
        (row_bits | styles)[styles != ord(" ")],
    )
    pairs, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows = pairs >> FEATURE_BITS
    rates = counts / (words.counts[rows] / PASSAGE_WORDS + 1)
    offsets = np.searchsorted(rows, np.arange(len(words.offsets)))
    return TermFrequencies(
        (pairs & mask).astype(np.int32), rates.astype(np.float32), offsets
    )
