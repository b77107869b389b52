"""Tests for single-step and multi-step n-gram count exchange, checked against pure-Python sums."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from textpulse.llm import count_exchange
from textpulse.llm.count_exchange import MAX_FAN_OUT, ExchangeStep, concat_counts

NUM_SENDERS = 120
# Hot keys shared by every sender, simulating the frequent words that appear in every chunk.
COMMON_KEYS = np.array([0, 1 << 63, (1 << 64) - 1], np.uint64)


@pytest.mark.parametrize(
    "groups", [1, 2, MAX_FAN_OUT, MAX_FAN_OUT + 1, 16_000_000, MAX_FAN_OUT**2 + 1]
)
def test_step_covers_all_groups_within_max_fan_out(groups):
    step = ExchangeStep.first(groups)
    assert step.shards == step.fan_out <= MAX_FAN_OUT
    assert groups <= step.shards * step.teams <= 1.05 * groups


def test_multi_step_exchange_returns_exact_totals_with_bounded_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", 5)
    original_dealt = count_exchange.dealt
    max_group_sizes = []

    def record_max_group_size(df, turn, *keys):
        max_group_sizes.append(max(Counter(df.select(*keys).collect()).values()))
        return original_dealt(df, turn, *keys)

    monkeypatch.setattr(count_exchange, "dealt", record_max_group_size)
    step = ExchangeStep.first(NUM_SENDERS)
    rng = np.random.default_rng(0)
    key_pool = rng.integers(1 << 64, size=2000, dtype=np.uint64)
    keys_by_sender = [
        np.union1d(COMMON_KEYS, rng.choice(key_pool, sender))
        for sender in range(NUM_SENDERS)
    ]
    requests = []
    totals = {False: Counter(), True: Counter()}
    for sender, keys in enumerate(keys_by_sender):
        counts = rng.integers(3, size=len(keys))
        is_tuning = sender % 7 == 0
        requests.append(
            step.questions(1, sender, keys, counts, counts if is_tuning else None)
        )
        for retained in (False,) if is_tuning else (False, True):
            totals[retained] += Counter(dict(zip(keys.tolist(), counts.tolist())))

    responses, distinct_counts = step.answers(
        spark.createDataFrame(pa.concat_tables(requests))
    )
    responses = responses.toArrow().sort_by("shard")
    assert (step.shards, step.teams) == (5, 25) and max(
        max_group_sizes
    ) < NUM_SENDERS / 4
    assert distinct_counts == {
        "distinct": len(totals[False]),
        "retained_distinct": len(totals[True]),
    }
    for sender, keys in enumerate(keys_by_sender):
        received = responses.filter(pc.equal(responses["sender"], sender))
        for retained in (False, True) if sender % 7 == 0 else (False,):
            assert concat_counts(received, "retained", retained).tolist() == [
                totals[retained][k] for k in keys.tolist()
            ]
