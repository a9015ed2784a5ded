"""Compute exact token counts by running the tokenizer once per distinct pre-token.

A pre-token is a span of text whose boundaries no token can cross. The corpus's pre-tokens are
deduplicated and tokenized, and their piece counts are joined to each document's pre-token
frequencies. A bounded table of the most frequent pre-tokens is broadcast for a map-side join. Only
the remaining pre-tokens use a shuffle join, which keeps hot keys out of the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import segment_ids, segment_sums
from shoptrail.llm.exchange import select_most_frequent
from shoptrail.llm.pretokens import Pretokenizer, load_pretokenizer
from shoptrail.llm.texts import iter_chunks, select_texts
from shoptrail.operators.joins import explode_range
from shoptrail.sources.scratch import staged

CHUNK_BYTES = 8 << 20
MAX_BROADCAST_PRETOKEN_BYTES = 32


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, excluding BOS and EOS tokens.

    Null or empty text has zero tokens. Null ids and duplicate rows are preserved.

    Args:
        tokenizer_path: A `.model`, `.json` or `.tiktoken` file. A special token string in the text
            counts as one token with a `.json` file and as ordinary text with the other formats.
        max_broadcast_rows: Maximum number of pre-tokens to broadcast. Does not affect the result.
    """
    pretokenizer = load_pretokenizer(tokenizer_path)
    texts = select_texts(documents)
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: _count_pretokens(batches, pretokenizer),
        "pretoken binary, count long",
    )
    pretoken_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("count").alias("count")
    )
    vocabulary = staged(
        pretoken_counts.mapInArrow(
            lambda batches: _add_piece_counts(batches, pretokenizer),
            "pretoken binary, count long, pieces long",
        )
    )
    short_pretokens = vocabulary.filter(
        F.octet_length("pretoken") <= MAX_BROADCAST_PRETOKEN_BYTES
    )
    frequent_pretokens = (
        select_most_frequent(short_pretokens, max_broadcast_rows)
        .select(["pretoken", "pieces"])
        .combine_chunks()
    )
    broadcast_pretokens = documents.sparkSession.sparkContext.broadcast(
        frequent_pretokens
    )

    # The checksum distinguishes different texts that share a doc_id.
    frequencies = texts.withColumn("checksum", F.hash("text")).mapInArrow(
        lambda batches: _count_document_pretokens(
            batches, pretokenizer, broadcast_pretokens.value
        ),
        "doc_id long, checksum int, pretoken binary, frequency long, n_bytes long",
    )
    is_subtotal = F.col("n_bytes").isNotNull()
    salted_key = F.coalesce(
        "pretoken", F.hash("doc_id", "checksum").cast("string").cast("binary")
    )
    joined_df = frequencies.withColumn("pretoken", salted_key).join(
        vocabulary, "pretoken", "left"
    )
    totals = joined_df.groupBy("doc_id", "checksum").agg(
        F.sum(
            F.col("frequency") * F.when(is_subtotal, 1).otherwise(F.col("pieces"))
        ).alias("sum"),
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("copies"),
    )
    exploded_df = explode_range(totals, F.lit(1), F.col("copies"), "copy")
    return exploded_df.select(
        "doc_id", "n_bytes", F.expr("sum div copies").alias("n_tokens")
    )


def _count_pretokens(batches, pretokenizer: Pretokenizer) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        pretokens, _ = pretokenizer.cut(chunk["text"])
        counts = np.bincount(pretokens.indices.to_numpy())
        yield pa.record_batch({"pretoken": pretokens.dictionary, "count": counts})


def _add_piece_counts(batches, pretokenizer: Pretokenizer) -> Iterator[pa.RecordBatch]:
    count_pieces = pretokenizer.counter()
    for chunk in iter_chunks(batches, column="pretoken"):
        piece_counts = count_pieces(
            [pretoken.decode() for pretoken in chunk["pretoken"].to_pylist()]
        )
        yield chunk.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _count_document_pretokens(
    batches, pretokenizer: Pretokenizer, frequent_pretokens: pa.Table
) -> Iterator[pa.RecordBatch]:
    """For each document, emit a row per rare pre-token and a token subtotal for frequent ones."""
    piece_counts = np.append(frequent_pretokens["pieces"].to_numpy(), 0)
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        pretokens, text_offsets = pretokenizer.cut(chunk["text"])
        lookup_indices = (
            pc.index_in(pretokens.dictionary, frequent_pretokens["pretoken"])
            .fill_null(-1)
            .to_numpy()
        )
        packed_keys = (segment_ids(text_offsets) << 32) | pretokens.indices.to_numpy()
        packed_keys, frequency = np.unique(packed_keys, return_counts=True)
        row_ids = packed_keys >> 32
        pretoken_ids = packed_keys & 0xFFFFFFFF
        row_offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
        rare_indices = np.flatnonzero(lookup_indices[pretoken_ids] < 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "checksum": chunk["checksum"],
                "pretoken": pa.nulls(len(chunk), pa.binary()),
                "frequency": segment_sums(
                    frequency * piece_counts[lookup_indices][pretoken_ids], row_offsets
                ),
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            }
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_ids[rare_indices]),
                "checksum": chunk["checksum"].take(row_ids[rare_indices]),
                "pretoken": pretokens.dictionary.take(pretoken_ids[rare_indices]),
                "frequency": frequency[rare_indices],
                "n_bytes": pa.nulls(len(rare_indices), pa.int64()),
            }
        )
