"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents that share a band bucket are candidates, but a bucket may hold a third of the corpus, so
its pairs are never enumerated. Only edges between components matter, and they are found in stages:

1. Collapse exact duplicates to a single representative.
2. Verify each document against one of its bucket leaders. A bucket whose members then form a single
   component is resolved, regardless of its size. This handles clusters of near duplicates.
3. Rebucket the members of unresolved buckets by their rarest shingles, using the exact prefix and
   positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
   (2008). This prunes documents that only share boilerplate. Repeat step 2 on the new buckets.
4. While a bucket still holds components that could merge under those filters, verify a sample of
   its members against its other components and remove them from it. The sample grows with each
   iteration, and components that have already merged are not compared again.

No stage is capped, so the result is the same as verifying every candidate pair. Joins on skewed
keys (large duplicate groups, large buckets and leaders with many followers) are always salted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from chronomart.llm.arrays import build_list_array, lengths_to_parent_indices
from chronomart.llm.components import find_components, with_component_id
from chronomart.llm.shards import (
    Columns,
    map_shards,
    map_texts,
    checkpoint_rows,
    checkpoint_with_count,
    unpack_passthrough_columns,
)
from chronomart.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from chronomart.operators.reach import Reach
from chronomart.operators.salting import (
    GROUP_SIZE_COLUMN,
    Salting,
    group_size_agg,
    salted_join_groups,
)

# Approximate number of pairs verified per bucket member in the first sampling iteration.
INITIAL_BUDGET = 8
BUDGET_GROWTH_FACTOR = 4

# Approximate cost of processing one pair of texts, relative to one narrow row.
PAIR_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the defaults, banding misses a pair exactly at the threshold about once in four million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_slots: int = 4


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Text is split on ASCII
    whitespace, with A-Z lowercased. Matches are verified exactly against the full shingle sets.
    Rows with null or blank text or a null id match nothing and are kept. Rows that share an id are
    compared separately but always belong to the same component.
    """
    sketches = _compute_sketches(docs, similarity)
    components = _find_duplicate_components(docs, sketches, similarity)
    labelled = with_component_id(
        sketches.select("doc_id", "size"), components, "doc_id"
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.withColumnRenamed("size", "n_shingles").withColumn(
        "kept", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` marks as ``kept``, unchanged."""
    components = _find_duplicate_components(
        docs, _compute_sketches(docs, similarity), similarity
    )
    return Reach.of(components.select(col("node").alias("doc_id")), ["doc_id"]).outside(
        docs
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    return docs.select(col("doc_id").cast("long"), xxhash64(text).alias("key"), text)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts):
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_slots
        )
        offsets = np.arange(len(texts) + 1) * similarity.bands
        return shingle_sets.sizes, build_list_array(
            compute_band_keys(signatures, similarity.bands).ravel(), offsets
        )

    hashed_docs = _with_text_key(docs).withColumn("digest", unhex(sha2("text", 256)))
    schema_ddl = "size long, bands array<long>"
    passthrough_columns = ["doc_id", "key", "digest"]
    # Keep shards small, since every shingle needs its own permutation of the signature slots.
    return checkpoint_rows(
        unpack_passthrough_columns(
            map_texts(
                hashed_docs,
                sketch_texts,
                schema_ddl,
                passthrough_columns,
                shard_bytes=2**20,
            )
        )
    )


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    valid_sketches = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    representatives = checkpoint_rows(
        valid_sketches.groupBy("digest", "key").agg(
            F.min("doc_id").alias("doc_id"),
            any_value("bands").alias("bands"),
            group_size_agg(),
        )
    )
    representative_ids = representatives.select(
        "digest", col("doc_id").alias("original"), GROUP_SIZE_COLUMN
    )
    duplicate_groups = representative_ids.filter(col(GROUP_SIZE_COLUMN) > 1)
    exact_duplicates = salted_join_groups(
        valid_sketches.select("digest", "doc_id"), duplicate_groups, "digest"
    )

    banded = representatives.select("doc_id", "key", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("key").alias("leader"), group_size_agg()
    )
    candidate_buckets = checkpoint_rows(buckets.filter(col(GROUP_SIZE_COLUMN) > 1))
    members = checkpoint_rows(
        salted_join_groups(banded, candidate_buckets, "bucket").drop(GROUP_SIZE_COLUMN)
    )
    texts = checkpoint_rows(
        Reach.of(members, ["doc_id", "key"]).inside(_with_text_key(docs)).distinct()
    )
    verify_pairs = partial(_verified, texts, similarity)

    edges = exact_duplicates.select("doc_id", "original").union(
        verify_pairs(_pair_with_best_leader(members))
    )
    components = find_components(edges)
    if (unresolved := _find_unresolved_members(members, components)) is None:
        return components
    members = checkpoint_rows(
        _bucket_by_rare_shingles(texts.join(unresolved, "key"), similarity)
    )
    for iteration in count():
        members, n_remaining = checkpoint_with_count(
            _find_linkable_members(members, components)
        )
        if not n_remaining:
            return components
        if iteration == 0:
            pairs = _pair_with_best_leader(members.filter("outsider"))
        else:
            uniform_hash = pmod(xxhash64("key", lit(iteration)), 2**32) / 2**32
            is_sampled = uniform_hash * col(
                "outsiders"
            ) < INITIAL_BUDGET * BUDGET_GROWTH_FACTOR ** (iteration - 1)
            sampled = members.filter(is_sampled)
            members = members.filter(~is_sampled)
            pairs = _generate_candidate_pairs(sampled, sampled.union(members))
            pairs = pairs.union(_generate_candidate_pairs(members, sampled)).distinct()
        components = find_components(components.union(verify_pairs(pairs)))


def _pair_with_best_leader(members: DataFrame) -> DataFrame:
    """Pair each member's key with the key of the most frequent leader across its buckets."""
    followers = members.filter(col("key") != col("leader"))
    return followers.groupBy("key").agg(mode("leader", deterministic=True))


def _find_unresolved_members(
    members: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return ``key`` and ``component_id`` for members of mixed buckets, or None if none exist."""
    labelled = with_component_id(members.drop("leader"), components, "doc_id")
    mixed_buckets, n_mixed = checkpoint_with_count(_find_mixed_buckets(labelled))
    if not n_mixed:
        return None
    unresolved = salted_join_groups(labelled, mixed_buckets, "bucket", "left_semi")
    return checkpoint_rows(unresolved.select("key", "component_id").distinct())


def _find_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their member counts."""
    is_mixed = F.min("component_id") < F.max("component_id")
    buckets = labelled.groupBy("bucket").agg(group_size_agg(), is_mixed.alias("mixed"))
    return buckets.filter("mixed").drop("mixed")


def _bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket texts by prefix filtering, so every similar cross-component pair shares a bucket.

    Such a pair can only share shingles that occur in multiple components. Given the position of
    their rarest shared shingle in a text's sorted list, their overlap is at most the suffix from
    that position, which bounds the other text's size by ``largest_partner``.
    """

    def explode_shingles(shard):
        shingle_sets = build_shingle_sets(shard["text"], similarity.shingle_words)
        row_indices = lengths_to_parent_indices(shingle_sets.sizes)
        id_columns = (
            shard[name].take(row_indices) for name in ("doc_id", "key", "component_id")
        )
        yield *id_columns, shingle_sets.sizes[row_indices], shingle_sets.hashes.view(
            np.int64
        )

    schema_ddl = "doc_id long, key long, component_id long, size long, bucket long"
    shingles = map_shards(texts, explode_shingles, schema_ddl)
    sorted_shingles = (
        salted_join_groups(
            shingles.drop("component_id"),
            checkpoint_rows(_find_mixed_buckets(shingles)),
            "bucket",
        )
        .groupBy("doc_id", "key", "size")
        .agg(
            sort_array(collect_list(struct(GROUP_SIZE_COLUMN, "bucket")))[
                "bucket"
            ].alias("shared")
        )
    )
    percent, size = similarity.percent, col("size")
    prefix_length = F.size("shared") - ceil(size * percent / 100).cast("int") + 1
    prefix_shingles = sorted_shingles.filter(prefix_length > 0).select(
        "doc_id",
        "key",
        "size",
        F.size("shared").cast("long").alias("n_shared"),
        posexplode(F.slice("shared", 1, prefix_length)).alias("place", "bucket"),
    )
    max_overlap = col("n_shared") - col("place")
    max_partner_size = floor(max_overlap * (100 + percent) / percent) - size
    return prefix_shingles.select(
        "doc_id", "key", "size", "bucket", max_partner_size.alias("largest_partner")
    )


def _find_linkable_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that could still connect two components, with their bucket statistics.

    ``leader`` is the bucket member most likely to match, and ``outsiders`` counts the members
    outside the bucket's largest component.
    """
    base_members = members.select("doc_id", "key", "size", "bucket", "largest_partner")
    labelled = with_component_id(base_members, components, "doc_id")
    component_stats = labelled.groupBy("bucket", "component_id").agg(
        F.count("*").alias("texts"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_accepted"),
        F.max(struct(col("largest_partner") - col("size"), "key")).alias("best"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("texts").alias(GROUP_SIZE_COLUMN),
        (F.sum("texts") - F.max("texts")).alias("outsiders"),
        F.max(struct("texts", "component_id"))["component_id"].alias("largest_group"),
        F.min("smallest").alias("smallest"),
        F.max("largest_accepted").alias("largest_accepted"),
        F.max("best")["key"].alias("leader"),
    )
    within_size_bounds = expr(
        "smallest <= largest_partner AND size <= largest_accepted"
    )
    outside_largest_component = (col("component_id") != col("largest_group")).alias(
        "outsider"
    )
    linkable = salted_join_groups(
        labelled, checkpoint_rows(bucket_stats.filter("outsiders > 0")), "bucket"
    ).filter(within_size_bounds)
    return linkable.select(
        *labelled.columns, "leader", "outsiders", outside_largest_component
    )


def _generate_candidate_pairs(members: DataFrame, others: DataFrame) -> DataFrame:
    """Return the keys of cross-component pairs that satisfy the size bounds.

    Pairs are generated in one direction only: from a member outside the bucket's largest component
    to a member of either the largest component or one with a higher id.
    """
    join_condition = expr(
        """a.bucket = b.bucket AND (NOT b.outsider OR a.component_id < b.component_id)
        AND a.size <= b.largest_partner AND b.size <= a.largest_partner"""
    )
    pairs = (
        members.filter("outsider").alias("a").join(others.alias("b"), join_condition)
    )
    return pairs.select(least("a.key", "b.key"), greatest("a.key", "b.key"))


def _verified(
    texts: DataFrame, similarity: SimilarityConfig, key_pairs: DataFrame
) -> DataFrame:
    """Return the id pairs of candidates whose exact Jaccard similarity meets the threshold."""
    pairs = checkpoint_rows(key_pairs.toDF("key", "other_key"))
    join_keys = pairs.select(explode(array("key", "other_key")).alias("key"))
    salting = Salting.of(join_keys.groupBy("key").count(), PAIR_WEIGHT)
    other_texts = texts.toDF("other_id", "other_key", "other_text")
    text_pairs = salting.join(
        salting.join(pairs, texts, "key"), other_texts, "other_key"
    )
    return map_shards(
        text_pairs,
        partial(_filter_similar_pairs, similarity),
        "doc_id long, other_id long",
    )


def _filter_similar_pairs(
    similarity: SimilarityConfig, pairs: pa.RecordBatch
) -> Iterator[Columns]:
    encoded_texts = pa.concat_arrays(
        [pairs["text"], pairs["other_text"]]
    ).dictionary_encode()
    shingle_sets = build_shingle_sets(
        encoded_texts.dictionary, similarity.shingle_words, perfect=True
    )
    pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
    intersections = (
        np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
        for i, j in pair_indices.T
    )
    overlap = np.fromiter(map(len, intersections), np.int64)
    is_similar = 100 * overlap >= similarity.percent * (
        shingle_sets.sizes[pair_indices].sum(axis=0) - overlap
    )
    yield pairs["doc_id"].filter(is_similar), pairs["other_id"].filter(is_similar)
