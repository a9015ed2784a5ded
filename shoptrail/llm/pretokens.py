"""Split texts into pre-tokens. No token crosses a pre-token boundary, so token counts are additive."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.arrays import sizes_to_offsets, segment_sums, to_binary
from shoptrail.llm.encoders import TokenizerFile
from shoptrail.llm.texts import SPACE

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# The UTF-8 bytes of each whitespace character, packed into an integer. The highest is U+3000.
WHITE_SPACE = [
    int.from_bytes(char.encode()) for char in map(chr, range(0x3001)) if char.isspace()
]

PieceCounter = Callable[[list[str]], list[int]]


class Pretokens(NamedTuple):
    """Flattened pre-tokens for a batch of texts, with the offsets that delimit each text."""

    values: pa.DictionaryArray
    bounds: np.ndarray


@dataclass(frozen=True)
class SentencePiecePretokenizer:
    """Pre-tokenizer for SentencePiece models with identity normalisation and byte fallback."""

    model: bytes

    def is_separable(self) -> bool:
        tokenizer = SentencePieceProcessor(model_proto=self.model)
        pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        probe = (
            "  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)]))
            + "  "
        )
        return (
            not any(
                "\n" in piece or SPACE_MARKER in piece.lstrip(SPACE_MARKER)
                for piece in pieces
            )
            and "<0x0A>" in pieces
            and tokenizer.normalize(probe)
            == SPACE_MARKER + probe.replace(" ", SPACE_MARKER)
        )

    def cut(self, texts: pa.Array) -> Pretokens:
        """Prepend the tokenizer's dummy prefix space, then split before newlines and runs of spaces."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        data, text_offsets = _concat_texts(
            [
                text and b" " + text.replace(SPACE_MARKER.encode(), b" ")
                for text in raw_texts
            ]
        )
        is_space = data == SPACE
        is_boundary = data == ord("\n")
        is_boundary[1:] |= is_space[1:] & ~is_space[:-1]
        return _split_at(is_boundary, data, text_offsets)

    def counter(self) -> PieceCounter:
        """Return a token counter. It prepends a newline, which absorbs the dummy prefix and never merges."""
        tokenizer = SentencePieceProcessor(model_proto=self.model)
        num_prefix_tokens = len(tokenizer.encode("\n"))

        def count_tokens(pretokens: list[str]) -> list[int]:
            lines = ["\n" + pretoken for pretoken in pretokens]
            return [
                len(ids) - num_prefix_tokens
                for ids in tokenizer.encode(lines, num_threads=1)
            ]

        return count_tokens


@dataclass(frozen=True)
class WhitespacePretokenizer:
    """Pre-tokenizer for `.json` or `.tiktoken` tokenizers that already split at a space after a word."""

    file: TokenizerFile

    def is_separable(self) -> bool:
        """Check that token counts are additive for all four-fragment probes and for control tokens."""
        encoder = self.file.encoder()
        control_tokens = list(encoder.controls.values())
        fragments = ["of", "the", "7", ".", "'s", " ", "\n", "\xa0"]
        probes = ["".join(parts) for parts in product(fragments, repeat=4)]
        probes += control_tokens + [
            f"a  {token}  {token} a" for token in control_tokens
        ]
        pretokens, offsets = self.cut(pa.array(probes))
        token_counts = np.array(
            [
                encoder.count(pretoken.decode())
                for pretoken in pretokens.dictionary.to_pylist()
            ]
        )
        probe_totals = segment_sums(token_counts[pretokens.indices.to_numpy()], offsets)
        return probe_totals.tolist() == [encoder.count(probe) for probe in probes]

    def cut(self, texts: pa.Array) -> Pretokens:
        """Split before every space that follows a non-whitespace character."""
        data, text_offsets = _concat_texts(texts.cast(pa.binary()).to_pylist())
        is_boundary = data == SPACE
        space_positions = np.flatnonzero(is_boundary)
        preceding_bytes = 0
        for lookback in range(3):
            preceding_bytes |= (
                data.take(space_positions - lookback - 1, mode="clip").astype(np.int32)
                << 8 * lookback
            )
            is_boundary[space_positions[np.isin(preceding_bytes, WHITE_SPACE)]] = False
        return _split_at(is_boundary, data, text_offsets)

    def counter(self) -> PieceCounter:
        encoder = self.file.encoder()
        return lambda pretokens: [encoder.count(pretoken) for pretoken in pretokens]


Pretokenizer = SentencePiecePretokenizer | WhitespacePretokenizer


def load_pretokenizer(path: str) -> Pretokenizer:
    """Load the pre-tokenizer for a tokenizer file. Raise ValueError if token counts are not additive."""
    file = TokenizerFile.read(path)
    pretokenizer = (
        SentencePiecePretokenizer(file.content)
        if file.suffix == ".model"
        else WhitespacePretokenizer(file)
    )
    if not pretokenizer.is_separable():
        raise ValueError(f"{path} rewrites texts or has pieces that span words")
    return pretokenizer


def _concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts) + b"\n", np.uint8)
    return data, sizes_to_offsets([len(text) for text in texts])


def _split_at(
    is_boundary: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
) -> Pretokens:
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Pretokens(
        to_binary(data, split_offsets).dictionary_encode(),
        np.searchsorted(split_offsets, text_offsets),
    )
