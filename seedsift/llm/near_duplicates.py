"""Find near duplicates with MinHash LSH (tensored banding) and verify them on full shingle sets.

Standard banding needs independent hashes for every LSH table. Here each document gets m half keys,
and every pair of them is the bucket key for one table: 128 hashes give 496 tables of 8, for which
standard banding would compute 3,968. Two documents are candidates if they share a bucket key.

No step enumerates all pairs in a bucket:

1. Deduplicate identical shingle sets into one node each.
2. Merge buckets into candidate groups, each with a hub: its most representative document.
3. Compare every member with its hub, which resolves most of a duplicate cluster in linear time.
4. Prune members whose unique shingles rule out a match, then compare the remaining unmatched ones
   with the rest of their group in block pairs of bounded size. Each block pair returns fewer edges
   than it has rows.
5. Compute the connected components of the verified edges to get the duplicate clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.llm import shingles, tokens
from seedsift.llm.components import connected_components
from seedsift.llm.corpus import join_rows_by_key, row_key
from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import materialize, materialize_as_parquet

# Minimum shingle count per document when sizing blocks, which also bounds the rows per block.
_MIN_TILE_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative probability is 8e-5 at exactly 75% similarity and 1e-6 at
    80%. ``block_shingles`` bounds each block in a block pair and does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    half_keys: int = 32
    hashes_per_half: int = 4
    block_shingles: int = 2**18

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets share fewer than two half keys, and so no bucket."""
        p = jaccard**self.hashes_per_half
        m = self.half_keys
        return (1 - p) ** m + m * p * (1 - p) ** (m - 1)


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Null texts and texts without words match nothing. Matching uses only
    the text: rows with duplicate ids are evaluated independently, and ``component_id`` is null only
    if every id in the component is null. Other columns do not affect the result.
    """
    assignments = _assign_components(documents, config)
    doc_id = F.col("row_key.doc_id")
    is_kept = doc_id.eqNullSafe(F.col("component_id")).alias("kept")
    return assignments.select(doc_id, "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each cluster, unchanged, breaking ties by row hash.

    Rows without words are deduplicated only if they are identical in every column.
    """
    assignments = _assign_components(documents, config).filter(
        "row_key.doc_id <=> component_id"
    )
    empty_text_key = F.when(F.col("n_shingles") == 0, F.col("row_key.row_hash"))
    representatives = assignments.groupBy(
        "root", F.col("component_id").alias("doc_id"), empty_text_key
    ).agg(F.min("row_key.row_hash").alias("row_hash"))
    keys_to_keep = representatives.select(
        F.struct("doc_id", "row_hash").alias("row_key")
    )
    return join_rows_by_key(documents, keys_to_keep).select("row.*")


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, component ``root`` and ``component_id``."""
    signature_fn = partial(
        shingles.signatures,
        width=config.shingle_words,
        half_keys=config.half_keys,
        hashes_per_half=config.hashes_per_half,
    )
    with_signatures = documents.select(
        row_key(documents).alias("row_key"),
        tokens.map_texts(documents, signature_fn, shingles.SIGNATURE_SCHEMA).alias(
            "signature"
        ),
    )
    signatures = materialize_as_parquet(
        with_signatures.select("row_key", "signature.*"), "signatures"
    )
    nodes = _deduplicate_shingle_sets(signatures)
    roots = connected_components(_find_verified_edges(documents, nodes, config))

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    node_roots = materialize(node_roots.select("digest", "copies", "first_id", "root"))
    components = node_roots.groupBy("root").agg(
        F.min("first_id").alias("name"), F.count("*").alias("sets")
    )
    node_components = join_skewed_groups(
        node_roots, materialize(components), "root", "sets", "digest"
    )
    assignments = join_skewed_groups(
        signatures, materialize(node_components), "digest", "copies", "row_key"
    )
    component_id = "if(n_shingles = 0, row_key.doc_id, name) AS component_id"
    return assignments.selectExpr("row_key", "n_shingles", "root", component_id)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct shingle set, with the key of a representative row."""
    distinct_sets = signatures.groupBy("digest", "n_shingles").agg(
        F.count("*").alias("copies"),
        F.min("row_key.doc_id").alias("first_id"),
        F.min("row_key").alias("row_key"),
        F.first("halves").alias("halves"),
    )
    return materialize_as_parquet(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``(hub, node)`` rows such that any two nodes sharing a bucket also share a hub."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    key_counts = half_keys.groupBy("half").agg(F.count("*").alias("holders"))
    # A bucket key can only be shared if both of its half keys occur in at least two nodes.
    shared_keys = join_skewed_groups(
        half_keys,
        materialize(key_counts.filter("holders > 1")),
        "half",
        "holders",
        "node",
    )
    tie_break = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**44
    candidates = shared_keys.groupBy("node").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        (F.sum(F.log("holders")) + tie_break).alias("typicality"),
    )
    candidates = materialize(candidates.filter("size(halves) > 1"))

    first_halves = candidates.select("*", F.posexplode("halves").alias("at", "first"))
    key_pairs = first_halves.withColumn(
        "second", F.expr("explode(slice(halves, at + 2, size(halves)))")
    )
    bucket_entries = key_pairs.select(
        F.xxhash64("first", "second").alias("key"), "node", "typicality"
    )
    buckets = bucket_entries.groupBy("key").agg(
        F.count("*").alias("members"),
        F.max_by("node", "typicality").alias("leader"),
        F.max("typicality").alias("rank"),
    )
    buckets = materialize(buckets.filter("members > 1"))
    node_leaders = join_skewed_groups(
        bucket_entries.drop("typicality"), buckets, "key", "members", "node"
    )
    node_leaders = materialize(node_leaders.select("node", "leader", "rank").distinct())

    # A bucket's hub is its leader's own top-ranked leader, which merges a cluster's buckets.
    hubs = node_leaders.groupBy(F.col("node").alias("follower")).agg(
        F.max_by("leader", "rank").alias("hub")
    )
    follower_counts = node_leaders.groupBy("leader").agg(
        F.count("*").alias("followers")
    )
    leaders = materialize(
        follower_counts.join(hubs.withColumnRenamed("follower", "leader"), "leader")
    )
    candidate_groups = join_skewed_groups(
        node_leaders, leaders, "leader", "followers", "node"
    ).select("hub", "node")
    return materialize(candidate_groups.union(leaders.select("hub", "hub")).distinct())


def _find_verified_edges(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard and return enough edges to connect all matching nodes."""
    candidate_groups = _build_candidate_groups(nodes)
    candidate_keys = nodes.join(candidate_groups, "node", "left_semi").select(
        "node", "row_key"
    )
    texts = join_rows_by_key(documents, candidate_keys, few=True).select(
        "node", "row.text"
    )
    shingle_fn = partial(shingles.shingle_sets, width=config.shingle_words)
    shingle_sets = texts.select(
        "node", tokens.map_texts(texts, shingle_fn, "array<bigint>").alias("set")
    )
    shingle_sets = materialize(shingle_sets)

    group_sizes = candidate_groups.groupBy("hub").agg(F.count("*").alias("members"))
    hubs = materialize(group_sizes.join(shingle_sets.toDF("hub", "hub_set"), "hub"))
    hub_pairs = join_skewed_groups(
        candidate_groups.join(shingle_sets, "node"), hubs, "hub", "members", "node"
    )
    intersection_size = F.size(F.array_intersect("set", "hub_set"))
    matches_hub = shingles.is_similar(
        intersection_size.cast("bigint"),
        F.size("set").cast("bigint"),
        F.size("hub_set"),
        config.percent,
    )
    hub_comparisons = hub_pairs.filter("node != hub").select(
        "hub", "node", matches_hub.alias("settled")
    )
    hub_comparisons = materialize(hub_comparisons)

    candidates = _prune_candidates(
        _filter_unresolved_groups(hub_comparisons).join(shingle_sets, "node"),
        config.percent,
    )
    block_edges = _compare_candidate_blocks(candidates, shingle_sets, config)
    return hub_comparisons.filter("settled").select("node", "hub").union(block_edges)


def _filter_unresolved_groups(members: DataFrame, *extra_aggs) -> DataFrame:
    """Filter materialized ``members`` to groups of two or more with an unmatched member."""
    group_stats = members.groupBy("hub").agg(
        F.count("*").alias("members"), F.bool_and("settled").alias("done"), *extra_aggs
    )
    group_stats = materialize(group_stats.filter("members > 1 AND NOT done"))
    return join_skewed_groups(members, group_stats, "hub", "members", "node").drop(
        "members", "done"
    )


def _prune_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any other in their group.

    A member's overlap with any other is at most ``shared_count``, the number of its shingles that
    also occur in another member. That may be too few even against the group's smallest set.
    """
    members = materialize(members)
    member_shingles = members.select("hub", "node", F.explode("set").alias("shingle"))
    shingle_counts = member_shingles.groupBy("hub", "shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("private"))
    )
    member_stats = members.selectExpr(
        "hub", "node", "settled", "bigint(size(set)) AS size"
    )
    member_stats = materialize(
        member_stats.join(unique_counts, ["hub", "node"], "left").fillna(0, "private")
    )
    shared_count = F.col("size") - F.col("private")
    best_partner_size = F.greatest(shared_count, F.col("smallest"))
    return (
        _filter_unresolved_groups(member_stats, F.min("size").alias("smallest"))
        .filter(
            shingles.is_similar(shared_count, F.col("size"), best_partner_size, percent)
        )
        .select("hub", "node", "settled", "size")
    )


def _compare_candidate_blocks(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each group's unmatched members with each other and with those that match the hub.

    Unmatched and matched members are hash-partitioned into separate blocks, with unmatched blocks
    numbered first. Each unmatched block is paired with itself and with every later block.
    """
    weight = F.greatest("size", F.lit(_MIN_TILE_WEIGHT)) / config.block_shingles
    matches_hub = F.col("settled")
    members = _filter_unresolved_groups(
        materialize(members),
        F.ceil(F.sum(F.when(matches_hub, 0).otherwise(weight))).alias("stray_blocks"),
        F.ceil(F.sum(F.when(matches_hub, weight).otherwise(0))).alias("settled_blocks"),
    )
    block_expr = """if(settled, stray_blocks + pmod(xxhash64(node), settled_blocks),
                  pmod(xxhash64(node), stray_blocks))"""
    other_block_expr = (
        "explode(sequence(0, stray_blocks + if(settled, 0, settled_blocks) - 1))"
    )
    replicated = members.join(shingle_sets, "node").selectExpr(
        "*", f"{block_expr} AS block", f"{other_block_expr} AS other"
    )
    block_pairs = replicated.selectExpr(
        *("hub", "least(block, other) AS low", "greatest(block, other) AS high"),
        *("block", "node", "settled", "set"),
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        node_ids, block_ids, low, high = (
            block_pair[name].to_numpy() for name in ("node", "block", "low", "high")
        )
        edges = shingles.find_spanning_edges(
            block_pair["set"].combine_chunks(),
            probes=np.flatnonzero(block_ids == low),
            partners=np.flatnonzero(block_ids == high),
            groups=np.where(
                block_pair["settled"].to_numpy(), block_pair["hub"].to_numpy(), node_ids
            ),
            percent=config.percent,
        )
        endpoints = node_ids[np.array(list(edges), np.intp).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "partner": endpoints[:, 1]})

    return block_pairs.groupBy("hub", "low", "high").applyInArrow(
        compare_blocks, "node bigint, partner bigint"
    )
