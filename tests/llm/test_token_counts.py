"""Test token counts against a reference that encodes each text without chunking."""

import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm.inputs import get_tokenizer_path
from shoptrail.llm.queries import document_token_counts
from shoptrail.llm.token_counts import count_tokens
from tests.llm.corpus import make_corpus, make_edge_case_rows
from tests.results import assert_rows_equal, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 37,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "the",
    "ing",
    ");",
    "<s>",
    "ﬁ",
    "日",
    "😀",
    "7",
]


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


def count_tokens_unchunked(model_path: str, rows: list[tuple]) -> list[tuple]:
    encode = SentencePieceProcessor(model_file=model_path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 30, 1 << 20])
def test_counts_are_exact_for_any_broadcast_limit(spark, model, broadcast_rows):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 14))) for n in range(800)
    ] + make_edge_case_rows()
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), model, broadcast_rows),
        count_tokens_unchunked(model, rows),
    )


def test_document_token_counts_on_sample_data(spark, model, data_root):
    rows = collect_sorted_rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [(*row, row[2] > 4096) for row in count_tokens_unchunked(model, rows)]
    assert any(row[3] for row in expected)
    assert_rows_equal(document_token_counts(spark, str(data_root / "sf0.01")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, model, rows):
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), model), [(1, 0, 0)] * len(rows)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"]
)
def test_counts_are_exact_for_json_and_tiktoken_formats(spark, name):
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        " ",
        "'s",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
        "à",
        "\u0301",
        "<|endoftext|>",
    ]
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 14))) for n in range(3000)
    ] + make_edge_case_rows()
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), get_tokenizer_path(name), 30).drop(
            "n_bytes"
        ),
        [
            (n, len(tokenizer.encode(text or "", add_special_tokens=False)))
            for n, text in rows
        ],
    )


def test_rejects_tokenizer_with_multiword_token(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(f"{tmp_path}/phrases.json")
    with pytest.raises(ValueError, match="span words"):
        count_tokens(make_corpus(spark, []), f"{tmp_path}/phrases.json")
