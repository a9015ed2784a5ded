"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

A signature is two collections of m half keys, and each pair of a left and a right half key is the
key for one hash table (Andoni and Indyk 2006; Christiani 2019). This gives m^2 tables from 2m half
keys. A half key unique to one document cannot be part of a shared key, so most documents produce no
keys at all.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated
first. Each remaining document is verified against one leader, which resolves a large cluster of
near duplicates in linear time. Documents with too few shingles in common with others are then
pruned, which removes those that only share a passage. The rest of each bucket is verified in tiles
of bounded size, which emit only edges that merge components. None of these steps loses connectivity
between matching candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)
from shoptrail.llm.texts import iter_chunks, select_texts, hash_words
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import skew_safe_join
from shoptrail.sources.scratch import staged

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, halves array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for matching documents.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        words: Number of words per shingle.
        miss: Probability that a pair exactly at the threshold shares no hash table key.
        half_key: Number of minhashes per half key. Higher values give fewer false positives.
    """

    percent: int = 80
    words: int = 5
    miss: float = 1e-5
    half_key: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss < 1
            and min(self.words, self.half_key) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def halves(self) -> int:
        """Number of half keys per collection. A pair is missed if either collection has no match."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_key
        return (
            math.ceil(math.log(self.miss / 2) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold given intersection and set sizes, as arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shingles_per_tile: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Words are split on ASCII whitespace, with A-Z lowercased, and a text shorter than the shingle
    width forms a single shingle. `component_id` is the smallest id in the connected component, and
    that document is kept. Null or blank texts match nothing. Rows with a null id also match nothing
    and are kept. Rows that share an id are one document, which can match on any of its texts.

    `shingles_per_tile` bounds task memory and does not affect the result.
    """
    texts = select_texts(documents)
    signatures = staged(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, config), SIGNATURE_SCHEMA
        )
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = staged(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves")
        )
    )
    exact_matches = valid_signatures.select(
        "digest", F.col("doc_id").alias("source")
    ).join(representatives, "digest")

    memberships = staged(_find_candidate_buckets(representatives, config.halves))
    collision_counts = staged(
        memberships.groupBy("doc_id").agg(F.sum("count").alias("company"))
    )
    shingle_sets = texts.join(collision_counts, "doc_id", "left_semi").mapInArrow(
        lambda batches: _compute_signatures(batches, config, with_sets=True),
        f"{SIGNATURE_SCHEMA}, shingles array<long>",
    )
    shingle_sets = staged(shingle_sets.dropDuplicates(["doc_id", "digest"]))
    doc_anchors = staged(
        _assign_anchors(memberships, collision_counts, shingle_sets, config)
    )
    unresolved = _find_unresolved_memberships(
        memberships, doc_anchors, shingle_sets, config
    )
    by_tile_pair = (
        _assign_tile_pairs(unresolved, shingles_per_tile)
        .join(shingle_sets, "doc_id")
        .groupBy("low", "high")
    )
    edges = (
        by_tile_pair.applyInArrow(
            lambda rows: _spanning_links(rows, config), "source long, target long"
        )
        .union(doc_anchors.select("doc_id", "anchor"))
        .union(exact_matches.select("source", "doc_id"))
    )
    components = connected_components(edges.filter("source != target"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    doc_components = skew_safe_join(
        components, min_ids, ["component"]
    ).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce("component_id", "doc_id")
    return signatures.join(doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _compute_signatures(
    batches, config: SimilarityConfig, with_sets: bool = False
) -> Iterator[pa.RecordBatch]:
    seeds = mix64(np.arange(2 * config.halves * config.half_key)).reshape(
        -1, config.half_key
    )
    for chunk in iter_chunks(batches, 1 << 19):
        shingles, offsets = _hash_shingles(chunk["text"], config.words)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        high_bits = (shingles >> 32).astype(np.uint32)
        low_bits = shingles.astype(np.uint32)
        half_keys = np.zeros((len(chunk), len(seeds)), np.uint64)
        for key_idx, key_seeds in enumerate(seeds):
            key = np.full(len(nonempty_rows), key_seeds[0])
            for seed in key_seeds:
                permuted = high_bits * (seed.astype(np.uint32) | 1)
                permuted += low_bits
                key = (
                    key + np.minimum.reduceat(permuted, offsets[nonempty_rows])
                ) * GOLDEN_GAMMA
            half_keys[nonempty_rows, key_idx] = key
        shingle_sets = [
            _deduplicate_sorted(part)
            for part in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
            ],
            "halves": list(half_keys.view(np.int64)),
        }
        yield pa.record_batch(
            columns | ({"shingles": shingle_sets} if with_sets else {})
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, including duplicates, and each text's offsets into them."""
    word_hashes, offsets = hash_words(texts)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    sizes = np.diff(offsets)
    sizes = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    starts = offsets[:-1] + width * np.arange(len(texts))
    return mix64(hashes[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's row `count`."""
    return rows.join(staged(rows.groupBy(key).count().filter("count > 1")), key)


def _find_candidate_buckets(signatures: DataFrame, size: int) -> DataFrame:
    """Return the `doc_id`s and member `count` of each LSH `bucket` with multiple members."""
    half_keys = signatures.select(
        "doc_id", F.posexplode("halves").alias("place", "half")
    )
    is_left = F.col("place") < size
    by_document = _filter_duplicate_keys(half_keys, "half").groupBy("doc_id")
    shared_half_keys = by_document.agg(
        F.collect_set(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_set(F.when(~is_left, F.col("half"))).alias("rights"),
    )
    bucket_keys = shared_half_keys.withColumn("left", F.explode("lefts")).withColumn(
        "right", F.explode("rights")
    )
    bucket_keys = bucket_keys.select(
        "doc_id", F.xxhash64("left", "right").alias("bucket")
    )
    return _filter_duplicate_keys(bucket_keys, "bucket")


def _assign_anchors(
    memberships: DataFrame,
    collision_counts: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Set each document's `anchor` to its leader if they match, or to itself otherwise.

    A bucket's head is the member with the most collisions across all its buckets (`company`), which
    tends to be near the centre of its cluster. A document's leader is the most frequent head among
    its buckets, and its `centre` is the head with the most collisions.
    """
    priority = F.struct("company", F.col("doc_id").alias("id"))
    bucket_heads = (
        memberships.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(F.max(priority).alias("head"))
    )
    head_counts = (
        skew_safe_join(memberships, bucket_heads, ["bucket"], "inner")
        .groupBy("doc_id", "head")
        .count()
    )
    leaders = head_counts.groupBy("doc_id").agg(
        F.max(F.struct("count", "head"))["head"]["id"].alias("leader"),
        F.max("head")["id"].alias("centre"),
    )
    leader_shingles = shingle_sets.select(
        F.col("doc_id").alias("leader"), F.col("shingles").alias("theirs")
    )
    pairs = leaders.join(shingle_sets, "doc_id").join(leader_shingles, "leader")
    pairs = pairs.withColumn(
        "common", F.size(F.array_intersect("shingles", "theirs")).cast("long")
    )
    is_match = config.holds(F.col("common"), F.col("n_shingles"), F.size("theirs"))
    anchor = F.when(is_match, F.col("leader")).otherwise(F.col("doc_id"))
    return pairs.select("doc_id", "n_shingles", "centre", anchor.alias("anchor"))


def _filter_multi_anchor_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs with more than one distinct `anchor`."""
    keys = rows.groupBy(key).agg((F.min("anchor") != F.max("anchor")).alias("is_mixed"))
    return rows.join(staged(keys.filter("is_mixed").select(key)), key, "left_semi")


def _find_unresolved_memberships(
    memberships: DataFrame,
    doc_anchors: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return bucket memberships of documents that may still match one with a different anchor.

    Such a match requires at least `config.percent` percent of the document's shingles to occur
    under other anchors.
    """
    mixed_memberships = _filter_multi_anchor_keys(
        memberships.drop("count").join(doc_anchors, "doc_id"), "bucket"
    )
    unresolved_docs = (
        mixed_memberships.select("doc_id", "anchor")
        .distinct()
        .join(shingle_sets, "doc_id")
    )
    shingles = unresolved_docs.select(
        "doc_id", "anchor", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_anchor_keys(shingles, "shingle").groupBy("doc_id").count()
    )
    is_candidate = 100 * F.col("count") >= config.percent * F.col("n_shingles")
    candidates = staged(
        doc_anchors.join(shared_counts, "doc_id").filter(is_candidate).drop("count")
    )
    return memberships.drop("count").join(candidates, "doc_id")


def _assign_tile_pairs(memberships: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Emit each document once per tile pair (`low`, `high`) in which it has candidates.

    Documents are grouped by centre and by whether they are anchored to it, and each group is split
    into tiles. A document is paired with every tile it shares a bucket with, unless all of that
    tile's documents in the bucket have the same anchor as it does.
    """
    tile_groups = memberships.withColumn(
        "crew", F.xxhash64("centre", F.col("anchor") == F.col("centre"))
    )
    # The minimum weight bounds a tile's document count, just as the limit bounds its shingle count.
    weights = tile_groups.select(
        "crew", "doc_id", F.greatest("n_shingles", F.lit(500)).alias("weight")
    )
    num_tiles = F.ceil(F.sum("weight") / shingles_per_tile).alias("tiles")
    tile_id = F.xxhash64("crew", F.pmod(F.xxhash64("doc_id"), "tiles")).alias("tile")
    tile_groups = skew_safe_join(
        tile_groups, weights.distinct().groupBy("crew").agg(num_tiles), ["crew"]
    )
    memberships = staged(tile_groups.select("doc_id", "bucket", "anchor", tile_id))

    sole_anchor = F.when(F.min("anchor") == F.max("anchor"), F.min("anchor")).alias(
        "sole_anchor"
    )
    bucket_tiles = memberships.groupBy("bucket", F.col("tile").alias("host")).agg(
        sole_anchor
    )
    # Most hash tables pair up the same tiles, so deduplicate buckets with identical tile sets.
    bucket_fingerprints = bucket_tiles.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("host", "sole_anchor")).alias("kind")
    )
    memberships, bucket_tiles = (
        skew_safe_join(rows, bucket_fingerprints, ["bucket"]).drop("bucket").distinct()
        for rows in (memberships, bucket_tiles)
    )
    # Skip all tiles of one anchor at once to avoid a quadratic join on a large resolved cluster.
    anchor_pairs = skew_safe_join(
        memberships, bucket_tiles.drop("host").distinct(), ["kind"], "inner"
    )
    cross_anchor_pairs = anchor_pairs.filter("NOT anchor <=> sole_anchor")
    assignments = skew_safe_join(
        cross_anchor_pairs,
        bucket_tiles,
        ["kind", "sole_anchor"],
        "inner",
        nulls_match=True,
    )
    tile_pair = F.least("tile", "host").alias("low"), F.greatest("tile", "host").alias(
        "high"
    )
    return assignments.select(*tile_pair, "doc_id", "anchor", "tile").distinct()


def _spanning_links(rows: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify the candidates between two tiles, or within one, skipping those already connected."""
    doc_ids, tile_ids, sizes = (
        rows[name].to_numpy() for name in ("doc_id", "tile", "n_shingles")
    )
    shingles = rows["shingles"].combine_chunks().flatten().to_numpy()
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_counts = segment_sums(is_shared, sizes_to_offsets(sizes))
    shared_sets = np.split(shingle_ids[is_shared], np.cumsum(shared_counts)[:-1])
    half_keys = (
        rows["halves"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(doc_ids), 2, -1)
    )
    components = rows["anchor"].to_numpy().copy()
    shingle_mask = np.zeros(len(doc_freqs), bool)
    is_single_tile = rows["low"][0] == rows["high"][0]

    edges = []
    candidates = np.flatnonzero(config.holds(shared_counts, sizes, shared_counts))
    for i, row in enumerate(candidates):
        others = candidates[:i]
        others = others[
            (components[others] != components[row])
            & (is_single_tile | (tile_ids[others] != tile_ids[row]))
        ]
        max_overlap = np.minimum(shared_counts[others], shared_counts[row])
        others = others[config.holds(max_overlap, sizes[others], sizes[row])]
        others = others[(half_keys[others] == half_keys[row]).any(axis=2).all(axis=1)]
        if not len(others):
            continue
        shingle_mask[shared_sets[row]] = True
        other_shingles = np.concatenate([shared_sets[other] for other in others])
        overlap = segment_sums(
            shingle_mask[other_shingles], sizes_to_offsets(shared_counts[others])
        )
        shingle_mask[shared_sets[row]] = False
        for other in others[config.holds(overlap, sizes[others], sizes[row])]:
            if components[other] != components[row]:
                edges.append((doc_ids[row], doc_ids[other]))
                components[components == components[other]] = components[row]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})
