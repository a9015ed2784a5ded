"""Test that the JSON and tiktoken formats of a vocabulary produce the same tokens and offsets."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shoptrail.llm.encoders import TokenizerFile
from shoptrail.llm.inputs import get_tokenizer_path

SPECIAL_TOKEN = "<marker>"
EDGE_CASE_FRAGMENTS = [
    " ",
    " " * 255,
    " " * 256,
    "\n",
    "\xa0",
    "\x1c",
    "'s",
    "the",
    "7",
    ".",
    "é",
    "日",
    "😀",
    SPECIAL_TOKEN,
]


def load_encoder(filename: str):
    return TokenizerFile.read(get_tokenizer_path(filename)).encoder([SPECIAL_TOKEN])


@pytest.fixture(scope="module")
def encoders():
    return load_encoder("byte_bpe_50k.json"), load_encoder("byte_bpe_50k.tiktoken")


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join))
@example(text="a <|endoftext|> b")
def test_token_ids_and_offsets_match_across_formats(encoders, text):
    json_tokens, tiktoken_tokens = (encoder.encode(text) for encoder in encoders)
    assert np.array_equal(json_tokens, tiktoken_tokens)
    assert [encoder.decode(json_tokens.ids) for encoder in encoders] == [text, text]


@pytest.mark.parametrize("character", [" ", "\n", "a", "7", "."])
def test_run_of_over_a_million_characters_round_trips(encoders, character):
    text = character * 1_100_000 + "x"
    tokens = encoders[1].encode(text)
    assert tokens.ends[-1] == len(text) and encoders[1].decode(tokens.ids) == text


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="model"):
        load_encoder("piece_bpe_32k.model")
