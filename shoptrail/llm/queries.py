"""Queries that run the LLM operators on full tables in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.chat import audit_formatted, format_conversations
from shoptrail.llm.contamination import find_benchmark_matches, flag_contaminated
from shoptrail.llm.inputs import read_table, get_tokenizer_path
from shoptrail.llm.language import identify_languages
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.multi_index import build_index, search
from shoptrail.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from shoptrail.llm.personal_data import PATTERNS, find_personal_data, fit_tagger
from shoptrail.llm.personal_data_examples import generate_training_examples
from shoptrail.llm.pitman_yor import fit_language_model, score_texts
from shoptrail.llm.sharding import Layout, document_size, reshard
from shoptrail.llm.token_counts import count_tokens
from shoptrail.sources.scratch import create_scratch_folder

SHARDS = 8
CONTEXT_TOKENS = 4096


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings, k=5), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model fitted on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(7) == 2
    model = fit_language_model(documents.filter(~is_held_out))
    return score_texts(model, documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels from four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    predictions = identify_languages(documents, F.when(~is_held_out, F.col("lang")))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with at least 85% similarity."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations for training and compute digests of the decoded tokens and masks."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return audit_formatted(
        format_conversations(conversations, tokenizer_path), tokenizer_path
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources at the original corpus size, returning one row per document occurrence."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed_df.select("document.doc_id", *mixed_df.columns[1:])


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the 4,096-token context window."""
    tokenizer_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the table into eight equally sized shards and return each document's location."""
    source_layout = Layout.dealt(read_table(spark, data_dir, "documents"), SHARDS)
    target_layout = reshard(
        source_layout, [1] * SHARDS, output_dir or create_scratch_folder(spark)
    )
    text = F.col("document.text")
    return target_layout.read().select(
        "document.doc_id",
        document_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    tagger = fit_tagger(generate_training_examples(spark))
    tagged_df = find_personal_data(read_table(spark, data_dir, "documents"), tagger)
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter(pattern_matches, lambda span: span["kind"] == kind)
        ).cast("long")

    return tagged_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the benchmark items matched."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(documents, matches)


def _fold_id(num_folds: int) -> Column:
    """Assign each document to a deterministic fold by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
