"""A common interface over tokenizer formats that returns token ids with character offsets."""

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for the rank files. The group before `\s+(?!\S)` does not affect matches:
# it consumes long whitespace runs in blocks to avoid a stack overflow in the regex engine.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)


class EncodedText(NamedTuple):
    """Token ids and spans in code points. A character split across tokens is in each one's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class HuggingFaceEncoder:
    """Encoder for a `tokenizers` file. `controls` maps ids to added tokens and markers."""

    def __init__(self, content: bytes, markers: Sequence[str]):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.add_special_tokens(list(markers))
        # Disable the post-processor, which may trim whitespace from the offsets.
        self.tokenizer.post_processor = None
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.controls = {
            token_id: token.content for token_id, token in added_tokens.items()
        }

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def encode(self, text: str) -> EncodedText:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
        return EncodedText(
            np.array(encoding.ids, np.int32), offsets[::2], offsets[1::2]
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class TiktokenEncoder:
    """Encoder for a `tiktoken` rank file. `controls` maps ids to markers.

    The tokens concatenate to the text's bytes, so offsets are cumulative sums of token lengths.
    """

    # By convention, the first id after the ranks is the end-of-text token.
    END_OF_TEXT = "<|endoftext|>"

    def __init__(self, content: bytes, markers: Sequence[str]):
        fields = content.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self.controls = dict(
            enumerate([self.END_OF_TEXT, *markers], max(ranks.values()) + 1)
        )
        special_tokens = {text: token_id for token_id, text in self.controls.items()}
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        vocab = ranks | {
            text.encode(): token_id for text, token_id in special_tokens.items()
        }
        is_char_start = np.frombuffer(b"".join(vocab), np.uint8) >> 6 != 0b10
        byte_offsets = np.cumsum([0, *map(len, vocab)])[:-1]
        token_ids = list(vocab.values())
        self._begun, self._covered = np.zeros((2, self.encoding.n_vocab), np.int32)
        self._begun[token_ids] = np.add.reduceat(
            is_char_start, byte_offsets, dtype=np.int32
        )
        self._covered[token_ids] = self._begun[token_ids] + ~is_char_start[byte_offsets]

    def count(self, text: str) -> int:
        """Count the tokens in `text`, treating special tokens as ordinary text."""
        return len(self.encoding.encode_ordinary(text))

    def encode(self, text: str) -> EncodedText:
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = self._begun.take(ids).cumsum()
        return EncodedText(ids, ends - self._covered.take(ids), ends)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


class TokenizerFile(NamedTuple):
    """Tokenizer file contents, serialized with tasks so executors need no access to the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        return cls(Path(path).suffix, Path(path).read_bytes())

    def encoder(
        self, markers: Sequence[str] = ()
    ) -> HuggingFaceEncoder | TiktokenEncoder:
        """Build the encoder, appending `markers` to its vocabulary as special tokens."""
        encoder_types = {".json": HuggingFaceEncoder, ".tiktoken": TiktokenEncoder}
        if self.suffix not in encoder_types:
            raise ValueError(
                f"need a {' or '.join(encoder_types)} tokenizer, not {self.suffix!r}"
            )
        return encoder_types[self.suffix](self.content, markers)
