"""Word and bigram counts for a corpus, in partitions of bounded size (the `shelf` column).

The partitions form a square grid. A bigram's first word determines its row and the second its
column, so a frequent word is spread over a whole row and column. Tasks pre-aggregate their text
into distinct bigrams, so a frequent bigram costs one entry per task. A task's output for a partition
is shuffled as one Spark row of varints, which takes about four bytes per bigram.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    distinct,
    mix64,
    encode_varints,
    run_offsets,
    decode_varints,
)
from shoptrail.llm.exchange import select_most_frequent
from shoptrail.llm.texts import CACHE_BYTES, iter_chunks, hash_words
from shoptrail.sources.scratch import staged

# The end-of-text token, also used as the context of a text's first word.
END_TOKEN = 0
# Number of frequent words given a short code. Others are encoded by hash and counted the same way.
NUM_SHORT_CODES = 1 << 20


class PartitionedKeys(NamedTuple):
    """Distinct `keys` grouped by partition, with the inverse `index`, partition ids and offsets."""

    keys: np.ndarray
    index: np.ndarray
    shelves: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class BigramPartitioner:
    """Encodes words and assigns words and bigrams to a `side` by `side` grid of partitions."""

    side: int
    frequent: Broadcast

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts as word codes, appending `END_TOKEN` to each."""
        frequent = pd.Index(self.frequent.value)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            hashes, offsets = hash_words(texts)
            rank = frequent.get_indexer(hashes)
            codes = (
                np.where(
                    rank >= 0, rank, (hashes >> 2).view(np.int64) + NUM_SHORT_CODES
                )
                + 1
            )
            return np.insert(codes, offsets[1:], END_TOKEN), offsets + np.arange(
                len(offsets)
            )

        return encode

    def word_shelf(self, codes: np.ndarray) -> np.ndarray:
        return (mix64(codes) % np.uint64(self.side**2)).astype(np.int32)

    def deal_words(self, codes: np.ndarray) -> PartitionedKeys:
        index, keys = _dense_rank(codes)
        return _partition_keys(keys, index, self.word_shelf(keys))

    def deal_pairs(self, words: PartitionedKeys) -> PartitionedKeys:
        """Partition the bigrams of complete texts, keyed by the ranks of their word codes."""
        code_order = np.argsort(words.keys)
        rank = np.argsort(code_order).take(words.index)
        grid_pos = self.word_shelf(words.keys[code_order]) % self.side
        bits = len(grid_pos).bit_length()
        keys, index = distinct((np.roll(rank, 1) << bits) | rank)
        partition_ids = grid_pos.take(keys >> bits) * self.side + grid_pos.take(
            keys & ((1 << bits) - 1)
        )
        return _partition_keys(keys, index, partition_ids)


@dataclass(frozen=True)
class BigramCounts:
    """Word and bigram counts for a corpus.

    Attributes:
        pairs: One row per partition (`shelf`), with `lone_contexts` and `lone_words` for singleton
            bigrams (seen once), and `contexts`, `words` and `counts` for the rest.
        words: One row per partition, with word `codes` and three `tallies` per word: its count and
            the number of singleton bigrams that start with it and that end with it.
        rare_pairs: The number of bigrams seen exactly once and exactly twice. `rare_words` holds
            the same for words.
    """

    shelving: BigramPartitioner
    pairs: DataFrame
    words: DataFrame
    tokens: int
    vocabulary: int
    rare_pairs: tuple[int, int]
    rare_words: tuple[int, int]


def count_bigrams(texts: DataFrame, task_tokens: int) -> BigramCounts:
    """Count the words and bigrams in `text`, with about `task_tokens` tokens per partition."""
    hash_counts = texts.mapInArrow(
        lambda batches: _count_words(batches, task_tokens), "hash long, count long"
    )
    hash_counts = staged(hash_counts.groupBy("hash").agg(F.sum("count").alias("count")))
    rare_aggs = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    num_tokens, vocab_size, *rare_words = hash_counts.agg(
        F.sum("count"), F.count("*"), *rare_aggs
    ).first()
    frequent = select_most_frequent(
        hash_counts.where("hash IS NOT NULL"), NUM_SHORT_CODES
    )
    frequent = frequent.sort_by([("count", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    partitioner = BigramPartitioner(
        math.ceil(math.sqrt((num_tokens or 1) / task_tokens)),
        texts.sparkSession.sparkContext.broadcast(frequent.view(np.uint64)),
    )

    def count_pairs(batches):
        encode = partitioner.encoder()
        for chunk in iter_chunks(batches, estimate_text_bytes(task_tokens)):
            codes = np.concatenate(
                [encode(part["text"])[0] for part in iter_chunks([chunk], CACHE_BYTES)]
            )
            words = partitioner.deal_words(codes)
            pairs = partitioner.deal_pairs(words)
            counts = encode_varints(np.bincount(pairs.index), pairs.bounds)
            yield pa.record_batch(encode_pairs(words, pairs) | {"counts": counts})

    partial_schema = "shelf int, contexts binary, words binary, counts binary"
    merged_schema = f"{partial_schema}, lone_contexts binary, lone_words binary, once long, twice long"
    pairs = texts.mapInArrow(count_pairs, partial_schema).groupBy("shelf")
    pairs = staged(pairs.applyInArrow(_merge_pair_counts, merged_schema))
    word_schema = "shelf int, codes binary, tallies binary"
    words = pairs.mapInArrow(
        lambda batches: _partial_word_counts(batches, partitioner), word_schema
    )
    words = staged(words.groupBy("shelf").applyInArrow(_merge_word_counts, word_schema))
    rare_pairs = tuple(
        count or 0 for count in pairs.agg(F.sum("once"), F.sum("twice")).first()
    )
    return BigramCounts(
        partitioner,
        pairs,
        words,
        num_tokens or 0,
        vocab_size,
        rare_pairs,
        tuple(rare_words),
    )


def estimate_text_bytes(num_tokens: int) -> int:
    """Estimate the size in bytes of a text with `num_tokens` tokens."""
    return 6 * num_tokens


def encode_pairs(words: PartitionedKeys, pairs: PartitionedKeys) -> dict[str, pa.Array]:
    """Encode the bigrams' first and second word codes as varints, one row per partition."""
    codes = np.sort(words.keys)
    bits = len(words.keys).bit_length()
    return {
        "shelf": pa.array(pairs.shelves),
        "contexts": encode_varints(
            codes.take(pairs.keys >> bits), pairs.bounds, rising=True
        ),
        "words": encode_varints(
            codes.take(pairs.keys & ((1 << bits) - 1)), pairs.bounds
        ),
    }


def decode_pairs(
    rows: pa.Table | pa.RecordBatch, prefix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the first and second word codes of the bigrams in `rows`."""
    return (
        decode_varints(rows[f"{prefix}contexts"], rising=True)[0],
        decode_varints(rows[f"{prefix}words"])[0],
    )


def sum_by_index(index: np.ndarray, values: np.ndarray | int, size: int) -> np.ndarray:
    """Sum `values` grouped by `index`."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, index, values)
    return sums


def _dense_rank(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's dense rank and the sorted distinct codes. Expects mostly duplicates."""
    return pd.factorize(codes, sort=True, size_hint=len(codes) // 4 + 1)


def _partition_keys(
    keys: np.ndarray, index: np.ndarray, partition_ids: np.ndarray
) -> PartitionedKeys:
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order), dtype=np.int32)
    partition_ids = partition_ids.take(order)
    offsets = run_offsets(partition_ids)
    return PartitionedKeys(
        keys.take(order),
        inverse_order.take(index),
        partition_ids[offsets[:-1]],
        offsets,
    )


def _count_words(batches, task_tokens: int) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts by hash, counting end-of-text tokens under a null hash."""
    for chunk in iter_chunks(batches, estimate_text_bytes(task_tokens)):
        words = [
            hash_words(part["text"])[0] for part in iter_chunks([chunk], CACHE_BYTES)
        ]
        hashes, counts = np.unique(np.concatenate(words), return_counts=True)
        yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})
        yield pa.record_batch({"hash": pa.nulls(1, pa.int64()), "count": [len(chunk)]})


def _merge_pair_counts(rows: pa.Table) -> pa.Table:
    (context_rank, contexts), (word_rank, words) = map(_dense_rank, decode_pairs(rows))
    bits = len(words).bit_length()
    keys, index = distinct((context_rank << bits) | word_rank)
    counts = sum_by_index(index, decode_varints(rows["counts"])[0], len(keys))
    contexts = contexts.take(keys >> bits)
    words = words.take(keys & ((1 << bits) - 1))
    is_singleton = counts == 1
    return pa.table(
        {
            "shelf": rows["shelf"][:1],
            "contexts": encode_varints(contexts[~is_singleton], rising=True),
            "words": encode_varints(words[~is_singleton]),
            "counts": encode_varints(counts[~is_singleton]),
            "lone_contexts": encode_varints(contexts[is_singleton], rising=True),
            "lone_words": encode_varints(words[is_singleton]),
            "once": [np.sum(is_singleton)],
            "twice": [np.sum(counts == 2)],
        }
    )


def _partial_word_counts(
    batches, partitioner: BigramPartitioner
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        code_arrays = [*decode_pairs(row, "lone_"), decode_varints(row["words"])[0]]
        words = partitioner.deal_words(np.concatenate(code_arrays))
        singleton_starts, singleton_ends, repeated = np.split(
            words.index, [len(code_arrays[0]), 2 * len(code_arrays[0])]
        )
        singleton_starts, singleton_ends = (
            sum_by_index(index, 1, len(words.keys))
            for index in (singleton_starts, singleton_ends)
        )
        counts = singleton_ends + sum_by_index(
            repeated, decode_varints(row["counts"])[0], len(words.keys)
        )
        yield pa.record_batch(
            {
                "shelf": words.shelves,
                "codes": encode_varints(words.keys, words.bounds, rising=True),
                "tallies": encode_varints(
                    np.column_stack([counts, singleton_starts, singleton_ends]).ravel(),
                    3 * words.bounds,
                ),
            }
        )


def _merge_word_counts(rows: pa.Table) -> pa.Table:
    codes, index = np.unique(
        decode_varints(rows["codes"], rising=True)[0], return_inverse=True
    )
    partial_counts = decode_varints(rows["tallies"])[0].reshape(-1, 3)
    sums = np.column_stack(
        [sum_by_index(index, column, len(codes)) for column in partial_counts.T]
    )
    return pa.table(
        {
            "shelf": rows["shelf"][:1],
            "codes": encode_varints(codes, rising=True),
            "tallies": encode_varints(sums.ravel()),
        }
    )
