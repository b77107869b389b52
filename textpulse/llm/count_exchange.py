"""Distributed aggregation of hashed n-gram counts that returns to each sender the global totals for its keys.

A sender range-partitions its sorted keys into *shards* and packs each range and its counts into one *request*. Each
shard aggregates its requests and responds with totals in request order, so responses do not need to include keys.

The number of senders and shards both grow with the corpus. In a direct all-to-all exchange, requests would shrink to
single keys, and the shard of a hot key would receive a request from every sender. When a single step would need too
many shards, senders are therefore grouped into *teams* for tree aggregation. A team merges its requests for a wide key
range and forwards them to the narrower shards in that range as a single sender. Responses follow the reverse path.
This bounds the number of requests and keys per task at any depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from textpulse.operators.staging import stage, stage_with_metrics
from textpulse.session import shuffle_partitions

# Maximum number of shards per sender. Above this, an extra step is cheaper than making requests even smaller.
MAX_FAN_OUT = 8192

# ``tuning_counts`` is the portion of ``counts`` from tuning texts, or null if the sender has none.
REQUEST_SCHEMA = pa.schema(
    {
        "order": pa.int32(),
        "shard": pa.int64(),
        "sender": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
        "tuning_counts": pa.binary(),
    }
)
# A sender with tuning texts receives a second response, whose ``retained`` totals exclude all tuning counts.
RESPONSE_SCHEMA = pa.schema(
    {
        "order": pa.int32(),
        "shard": pa.int64(),
        "sender": pa.int64(),
        "retained": pa.bool_(),
        "counts": pa.binary(),
        "distinct": pa.int64(),
    }
)


@dataclass(frozen=True)
class ExchangeStep:
    """One step of the exchange. Each task processes one team's requests to one of the ``shards``."""

    shards: int
    teams: int
    fan_out: int

    @classmethod
    def first(cls, min_groups: int) -> ExchangeStep:
        """Return the first step of the shortest exchange in which every step has at least ``min_groups`` groups."""
        num_steps = next(
            depth for depth in count(1) if MAX_FAN_OUT**depth >= min_groups
        )
        fan_out = next(
            n
            for n in count(math.floor(min_groups ** (1 / num_steps)))
            if n**num_steps >= min_groups
        )
        return cls(fan_out, fan_out ** (num_steps - 1), fan_out)

    def following(self) -> ExchangeStep:
        """Return the next step, in which this step's teams act as senders."""
        return ExchangeStep(
            self.shards * self.fan_out, self.teams // self.fan_out, self.fan_out
        )

    def questions(
        self,
        order: int,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        tuning_counts: np.ndarray | None,
    ) -> pa.Table:
        """Build a sender's per-shard requests from its sorted, distinct, unsigned 64-bit keys."""
        shard_ids = ((keys >> 32) * self.shards >> 32).astype(np.int64)
        rows = []
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids)]
        ):
            rows.append(
                {
                    "order": order,
                    "shard": shard_ids[start],
                    "sender": sender,
                    "gaps": pack(
                        np.diff(
                            keys[start:end],
                            prepend=self._first_key(int(shard_ids[start])),
                        )
                    ),
                    "counts": pack(counts[start:end]),
                    "tuning_counts": (
                        None
                        if tuning_counts is None
                        else pack(tuning_counts[start:end])
                    ),
                }
            )
        return pa.Table.from_pylist(rows, REQUEST_SCHEMA)

    def answers(self, questions: DataFrame) -> tuple[DataFrame, dict[str, int | None]]:
        """Return the staged responses and the ``distinct`` and ``retained_distinct`` unigram key counts."""
        if self.teams == 1:
            by_shard = dealt(questions, col("shard"), "order", "shard")
            distinct_unigrams = when(col("order") == 1, col("distinct"))
            responses_df, metrics = stage_with_metrics(
                by_shard.applyInArrow(
                    _aggregate_counts, from_arrow_schema(RESPONSE_SCHEMA)
                ),
                distinct=F.sum(when(~col("retained"), distinct_unigrams)),
                retained_distinct=F.sum(when(col("retained"), distinct_unigrams)),
            )
            return responses_df.dropna(subset="sender"), metrics
        by_team = self._by_team(
            stage(
                questions.withColumn("team", pmod(xxhash64("sender"), lit(self.teams)))
            )
        )
        merged_df = by_team.applyInArrow(
            lambda requests: self._passed_on(requests),
            from_arrow_schema(REQUEST_SCHEMA),
        )
        team_responses_df, metrics = self.following().answers(merged_df)
        routing_cols = {
            "part": col("shard"),
            "shard": expr(f"shard DIV {self.fan_out}"),
            "team": col("sender"),
        }
        cogrouped = by_team.cogroup(
            self._by_team(team_responses_df.withColumns(routing_cols))
        )
        return (
            stage(
                cogrouped.applyInArrow(
                    _fan_out_responses, from_arrow_schema(RESPONSE_SCHEMA)
                )
            ),
            metrics,
        )

    def _by_team(self, rows: DataFrame) -> GroupedData:
        return dealt(
            rows, col("shard") * self.teams + col("team"), "order", "shard", "team"
        )

    def _passed_on(self, questions: pa.Table) -> pa.Table:
        """Merge a team's requests and reshard them for the next step."""
        merged = _MergedRequests(questions)
        keys = merged.keys + self._first_key(merged.shard)
        team = questions["team"][0].as_py()
        return self.following().questions(
            merged.order,
            team,
            keys,
            merged.sums("counts"),
            merged.sums("tuning_counts"),
        )

    def _first_key(self, shard: int) -> np.uint64:
        """Return an inclusive lower bound on the shard's keys."""
        return np.uint64((shard << 32) // self.shards << 32)


class _MergedRequests:
    """Merged requests to one shard. ``keys`` holds their distinct keys as offsets from the shard's lower bound."""

    def __init__(self, questions: pa.Table):
        request_keys = [
            np.cumsum(unpack(deltas).view(np.uint64)) for deltas in questions["gaps"]
        ]
        self.keys, key_indices = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.order = questions["order"][0].as_py()
        self.shard = questions["shard"][0].as_py()
        self._places = np.split(
            key_indices, np.cumsum([len(keys) for keys in request_keys])[:-1]
        )
        self._questions = questions

    def sums(self, column: str) -> np.ndarray:
        """Sum the given count column by key."""
        sums = np.zeros(len(self.keys), np.int64)
        for key_indices, counts in zip(self._places, self._questions[column]):
            if counts.is_valid:
                sums[key_indices] += unpack(counts)
        return sums

    def answers(self, totals: Mapping[bool, np.ndarray]) -> Iterator[dict]:
        """Yield responses with the totals each sender requested. ``totals`` is keyed by the ``retained`` flag."""
        senders = self._questions["sender"].to_pylist()
        tuning_counts = self._questions["tuning_counts"]
        for sender, tuning, key_indices in zip(senders, tuning_counts, self._places):
            for retained in (False, True) if tuning.is_valid else (False,):
                yield self.answer(
                    retained, sender=sender, counts=pack(totals[retained][key_indices])
                )

    def answer(self, retained: bool, **fields: object) -> dict:
        """Build a ``RESPONSE_SCHEMA`` row for this shard."""
        return {"order": self.order, "shard": self.shard, "retained": retained} | fields


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's requests into responses. Rows with a null sender hold the shard's distinct key counts."""
    merged = _MergedRequests(questions)
    counts = merged.sums("counts")
    totals = {False: counts, True: counts - merged.sums("tuning_counts")}
    metric_rows = [
        merged.answer(retained, distinct=np.count_nonzero(sums))
        for retained, sums in totals.items()
    ]
    return pa.Table.from_pylist(
        [*metric_rows, *merged.answers(totals)], RESPONSE_SCHEMA
    )


def _fan_out_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    """Split the responses a team received into responses for its individual senders."""
    replies = replies.sort_by("part")
    totals = {
        retained: concat_counts(replies, "retained", retained)
        for retained in (False, True)
    }
    return pa.Table.from_pylist(
        list(_MergedRequests(questions).answers(totals)), RESPONSE_SCHEMA
    )


def concat_counts(responses: pa.Table, column: str, value: object) -> np.ndarray:
    """Unpack and concatenate the counts of the responses where ``column`` equals ``value``."""
    return np.concatenate(
        [
            unpack(part)
            for part in responses["counts"].filter(pc.equal(responses[column], value))
        ]
    )


def dealt(rows: DataFrame, turn: Column, *keys: str) -> GroupedData:
    """Group rows and partition the groups round-robin. Groups are few and large, so hashing would cause skew."""
    num_tasks = shuffle_partitions(rows.sparkSession)
    return (
        rows.withColumn("task", (turn % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", *keys)
    )


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers. Splitting into byte planes makes small values compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode the output of ``pack`` as signed 64-bit integers."""
    data = packed.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes()), "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.flatten().view(np.int64)
