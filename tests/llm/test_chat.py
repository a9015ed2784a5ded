"""Round-trip tests for conversation formatting. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.chat import (
    CLOSE,
    OPEN,
    SAY,
    ChatTemplate,
    audit_formatted,
    format_conversations,
)
from shoptrail.llm.encoders import TokenizerFile
from shoptrail.llm.inputs import get_tokenizer_path
from shoptrail.llm.queries import chat_digests
from shoptrail.sources.frames import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.results import assert_rows_equal, collect_dicts

EDGE_CASE_FRAGMENTS = [
    OPEN,
    SAY,
    CLOSE,
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    " ",
    "\n",
    "a",
    "é",
    "😀",
    "\x00",
]
message_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def tokenizer(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def template(tokenizer) -> ChatTemplate:
    return ChatTemplate(TokenizerFile.read(tokenizer))


def make_conversations(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | message_texts, message_texts),
        min_size=1,
        max_size=4,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(template, turns):
    encoded = template.encode(turns, ["assistant"])
    token_ids = encoded["token_ids"]
    loss_mask = encoded["loss_mask"]
    assert template.turns(template.decode(token_ids)) == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert template.unescape(template.decode(token_ids[loss_mask])) == assistant_text
    special_tokens = template.encoder.controls
    markers = [
        special_tokens[token_id] for token_id in token_ids if token_id in special_tokens
    ]
    assert markers == [OPEN, SAY, CLOSE] * len(turns)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "tied"),
        (1, 2, "assistant", " twice "),
        (1, 2, "assistant", " twice "),
        (1, -1, None, "no role"),
        (1, 0, "assistant", None),
        (None, 0, "assistant", "no id"),
        (0, 0, "assistant", long_text),
    ]
    leading_turns = [
        ("", "no role"),
        ("assistant", ""),
        *[("assistant", " twice ")] * 2,
    ]
    assert_rows_equal(
        chat_digests(make_conversations(spark, rows)).drop("formatted_chars"),
        [
            compute_expected_digests(
                1, [*leading_turns, ("user", "tied"), ("user", "last")]
            ),
            compute_expected_digests(None, [("assistant", "no id")]),
            compute_expected_digests(0, [("assistant", long_text)]),
        ],
    )


def test_splitting_large_conversation_preserves_tokens(spark, tokenizer, template):
    turns = [(["user", "assistant"][i % 2], generate_text(i, 20)) for i in range(300)]
    turns_df = make_conversations(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(
        turns_df, tokenizer, section_turns=64, part_chars=2000
    )
    parts = collect_dicts(formatted_df.orderBy("section", "part"))
    unsplit = template.encode(turns, ["assistant"])
    assert len({part["section"] for part in parts}) == 5
    assert not any(part["is_whole"] for part in parts)
    assert max(len(part["text"]) for part in parts) < 2300
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[
            column
        ].tolist()
    assert_rows_equal(
        audit_formatted(formatted_df, tokenizer),
        [(*compute_expected_digests(1, turns), len(unsplit["text"]))],
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_conversations(spark, [])).count() == 0
