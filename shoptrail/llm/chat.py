"""Tokenize conversations and build loss masks aligned by character offsets.

Each conversation is rendered as one string and encoded once. The tokens to include in the loss are
found by binary search of the turn spans in the token offsets. A turn is rendered as
`<turn>role<say>text</turn>`. The markers are special tokens with ids after the base vocabulary, so
no token crosses a text boundary.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.encoders import TokenizerFile
from shoptrail.llm.exchange import group_sorted_batches
from shoptrail.llm.texts import sanitize_text
from shoptrail.operators.joins import skew_safe_join
from shoptrail.sources.scratch import staged

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"

PART_KEY_SCHEMA = "conv_id long, section long, part int"
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
BATCH_CHARS = 1 << 20

Turn = tuple[str, str]


class ChatTemplate:
    """Renders, encodes and parses conversation turns.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of any marker or special token. This prevents control token injection and is reversible.
    """

    def __init__(self, tokenizer: TokenizerFile):
        self.encoder = tokenizer.encoder([OPEN, SAY, CLOSE])
        control_tokens = self.encoder.controls.values()
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        ]
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def encode(self, turns: Sequence[Turn], loss_roles: Sequence[str]) -> dict:
        """Return the rendered `text`, its `token_ids` and a `loss_mask` over `loss_roles` texts."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = OPEN + self.escape(role) + SAY
            body = self.escape(text)
            if role in loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(header + body + CLOSE)
            offset += len(rendered_turns[-1])
        rendered = "".join(rendered_turns)
        tokens = self.encoder.encode(rendered)
        mask = np.zeros(len(tokens.ids), bool)
        for start, end in loss_spans:
            mask[
                tokens.ends.searchsorted(start, "right") : tokens.starts.searchsorted(
                    end
                )
            ] = True
        return {"text": rendered, "token_ids": tokens.ids, "loss_mask": mask}

    def decode(self, token_ids: np.ndarray) -> str:
        return self.encoder.decode(token_ids)

    def turns(self, rendered: str) -> list[Turn]:
        matches = re.findall(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", rendered, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to each conversation and tokenize it.

    The input has `conv_id`, `turn`, `role` and `text`. Turns are sorted by number (nulls last),
    then by role and text. Duplicate rows are kept as separate turns, a null role or text is treated
    as empty, and rows with a null id form one conversation.

    Returns `conv_id`, `section`, `part`, `is_whole`, `text`, `token_ids` and `loss_mask`, with one
    row per conversation unless it is very large. Turns are partitioned into sections of
    `section_turns` turn numbers, and a new part starts once the current one reaches `part_chars`
    characters. Turns are never split, and concatenating a conversation's rows in order gives
    exactly the tokens of the whole conversation. Empty input produces empty output.

    The tokenizer is a `.json` file or a `.tiktoken` rank file; the latter is several times faster.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.col("turn") / section_turns).cast("long").alias("section"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    has_sections = (F.min(F.struct("section")) != F.max(F.struct("section"))).alias(
        "has_sections"
    )
    multi_section_ids = staged(
        turns.groupBy("conv_id").agg(has_sections).where("has_sections")
    )
    multi_section_ids = multi_section_ids.withColumn("has_sections", F.lit(1))
    turns = skew_safe_join(turns, multi_section_ids, ["conv_id"], nulls_match=True)

    def encode_partition(batches):
        template = ChatTemplate(tokenizer)
        keys = ["conv_id", "section", "has_sections"]
        for (conv_id, section, is_multi_section), group in group_sorted_batches(
            batches, keys
        ):
            for part, (part_turns, is_last) in enumerate(
                _split_into_parts(group, part_chars)
            ):
                is_whole = is_last and not part and not is_multi_section
                meta = {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "is_whole": is_whole,
                }
                yield meta | template.encode(part_turns, loss_roles)

    sorted_turns = turns.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    encoded_schema = "text string, token_ids array<int>, loss_mask array<boolean>"
    return _map_records(
        sorted_turns,
        encode_partition,
        f"{PART_KEY_SCHEMA}, is_whole boolean, {encoded_schema}",
    )


def audit_formatted(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation's token ids and loss mask, and compute digests of the result.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text, newline-terminated),
    `loss_chars` and `loss_sha256` (over the text selected by the mask) and `formatted_chars`. Rows
    are decoded before the shuffle. Text is shuffled only for multi-part conversations, which are
    then hashed incrementally.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)

    def decode_partition(batches):
        template = ChatTemplate(tokenizer)
        for batch in batches:
            keys = batch.select(["conv_id", "section", "part", "is_whole"]).to_pylist()
            for key, ids, mask in zip(keys, batch["token_ids"], batch["loss_mask"]):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                rendered = template.decode(ids)
                turns = template.turns(rendered)
                part = {
                    "n_turns": len(turns),
                    "text": "".join(f"{role}\n{text}\n" for role, text in turns),
                    "learned": template.unescape(template.decode(ids[mask])),
                    "formatted_chars": len(rendered),
                }
                yield key | (_compute_digests([part]) if key["is_whole"] else part)

    def finalize_digests(batches):
        for _, group in group_sorted_batches(batches, ["conv_id"]):
            parts = (part for batch in group for part in batch.to_pylist())
            first = next(parts)
            yield (
                first
                if first["turns_sha256"]
                else first | _compute_digests(chain([first], parts))
            )

    decoded_schema = f"{PART_KEY_SCHEMA}, {DIGEST_SCHEMA}, text string, learned string"
    decoded = _map_records(formatted.drop("text"), decode_partition, decoded_schema)
    sorted_parts = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return _map_records(
        sorted_parts, finalize_digests, f"conv_id long, {DIGEST_SCHEMA}"
    )


def _split_into_parts(
    batches: Iterable[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Yield `(turns, is_last)` per part, starting a new part once one reaches `part_chars`."""
    part, n_chars = [], 0
    for batch in batches:
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
            if n_chars >= part_chars:
                yield part, False
                part, n_chars = [], 0
            part.append((role, text))
            n_chars += len(OPEN + role + SAY + CLOSE) + len(text)
    yield part, True


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["learned"].encode())
        counts["n_turns"] += part["n_turns"]
        counts["loss_chars"] += len(part["learned"])
        counts["formatted_chars"] += part["formatted_chars"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_records(df: DataFrame, map_fn, schema_ddl: str) -> DataFrame:
    """Map Arrow batches to dict records with `map_fn`, then rebatch the records by text size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches):
        records, size = [], 0
        for record in map_fn(batches):
            records.append(record)
            size += len(record.get("text") or "") + 200
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_partition, schema)
