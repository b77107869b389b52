"""Format conversations for training, with loss masks aligned by token offsets.

Each conversation is rendered and then tokenized once. A binary search over the token offsets locates the tokens of
each turn that contributes to the loss.

Each conversation produces one output row unless it is very large. In that case it is split at turn boundaries: first
into *sections* by turn number, which are distributed across tasks, and then into *parts* of bounded size. Turn markers
are standalone tokens, so concatenating the parts exactly reproduces the full conversation's text, tokens and mask.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import compress, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor
from tokenizers import Tokenizer

from textpulse.llm.chat_template import Template
from textpulse.llm.corpus import sanitize_text
from textpulse.llm.rows import map_rows
from textpulse.session import shuffle_partitions

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "turns": pa.binary(),
        "loss_chars": pa.int64(),
        "loss": pa.binary(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormatter:
    """Format conversations using a ``tokenizers`` JSON file. The loss mask covers the text of ``trained_roles`` turns.

    Template markers are registered as special tokens. The tokenizer's own special tokens are also escaped in turn text.
    """

    def __init__(
        self,
        tokenizer_file: str | Path,
        template: Template = Template(),
        trained_roles: Sequence[str] = ("assistant",),
    ):
        self.tokenizer = Tokenizer.from_file(str(tokenizer_file))
        special_tokens = tuple(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        )
        self.template = replace(template, reserved=template.reserved + special_tokens)
        self.tokenizer.add_special_tokens(list(template.markers))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the post-processor because it may trim whitespace from the offsets.
        self.tokenizer.post_processor = None
        self._trained_roles = frozenset(trained_roles)

    def format(
        self, turns_df: DataFrame, section_turns: int = 256, part_chars: int = 1 << 18
    ) -> DataFrame:
        """Format ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) as ``FORMATTED_SCHEMA`` rows.

        A null role or text is treated as empty. Turns are sorted by turn number (nulls last), then by role and text.
        Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. A single turn is never split.
        """
        section_col = floor(col("turn") / section_turns).alias("section")
        sanitized_df = turns_df.select(
            col("conv_id").cast("long"),
            section_col,
            "turn",
            sanitize_text("role"),
            sanitize_text(),
        )
        partitioned_df = sanitized_df.repartition(
            shuffle_partitions(turns_df.sparkSession), "conv_id", "section"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), "role", "text"
        )
        return map_rows(
            sorted_df, lambda rows: self._parts(rows, part_chars), FORMATTED_SCHEMA
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Decode the tokens and masks from ``format`` and return one ``DIGEST_SCHEMA`` row per conversation.

        ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. The loss columns cover the
        unescaped text selected by the mask. They match the input if decoding is lossless, as with byte-level tokenizers.
        Parts are decoded before the shuffle. Only hashing requires sorted input, and it holds one part at a time.
        """
        decoded_df = map_rows(
            formatted_df.drop("formatted"),
            lambda parts: map(self._decoded, parts),
            DECODED_SCHEMA,
        )
        partitioned_df = decoded_df.repartition(
            shuffle_partitions(formatted_df.sparkSession), "conv_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "conv_id", asc_nulls_last("section"), "part"
        )
        return map_rows(sorted_df, _compute_digests, DIGEST_SCHEMA)

    def encode(self, turns: Sequence[tuple[str, str]]) -> dict:
        """Return the ``formatted`` text, ``token_ids`` and ``loss_mask`` for a sequence of ``(role, text)`` turns."""
        formatted_text, spans = self.template.render(turns)
        encoding = self.tokenizer.encode(formatted_text, add_special_tokens=False)
        loss_spans = [
            span for span, (role, _) in zip(spans, turns) if role in self._trained_roles
        ]
        return {
            "formatted": formatted_text,
            "token_ids": encoding.ids,
            "loss_mask": overlap_mask(encoding.offsets, loss_spans),
        }

    def _parts(self, rows: Iterable[dict], part_chars: int) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part_index, turns in enumerate(
                _chunk_turns(map(itemgetter("role", "text"), section_rows), part_chars)
            ):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part_index,
                } | self.encode(turns)

    def _decoded(self, part: dict) -> dict:
        formatted_text = self.tokenizer.decode(
            part["token_ids"], skip_special_tokens=False
        )
        loss_token_ids = list(compress(part["token_ids"], part["loss_mask"]))
        loss_text = self.template.unescape(
            self.tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        )
        turns = self.template.parse(formatted_text)
        return part | {
            "n_turns": len(turns),
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
            "loss_chars": len(loss_text),
            "loss": loss_text.encode(),
            "formatted_chars": len(formatted_text),
        }


def overlap_mask(
    token_spans: Sequence[tuple[int, int]], spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of ``spans``. Both inputs are sorted, half-open character ranges."""
    token_starts, token_ends = np.array(token_spans, np.int64).reshape(-1, 2).T.copy()
    mask = np.zeros(len(token_starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                token_ends.searchsorted(start, "right") : token_starts.searchsorted(
                    end, "left"
                )
            ] = True
    return mask


def _compute_digests(decoded: Iterable[dict]) -> Iterator[dict]:
    """Sum the counts and hash the decoded parts of each conversation. The input must already be sorted."""
    for conv_id, parts in groupby(decoded, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            counts = {name: count + part[name] for name, count in counts.items()}
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        } | counts


def _chunk_turns(
    turns: Iterable[tuple[str, str]], target_chars: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield chunks of whole turns, ending each chunk once it reaches or exceeds ``target_chars`` characters."""
    chunk, chunk_chars = [], 0
    for role, text in turns:
        chunk.append((role, text))
        chunk_chars += len(role) + len(text) + 1
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk
