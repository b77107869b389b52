"""Joins that handle data skew by salting hot keys.

A hot key's rows on the large (*facts*) side are salted to distribute them across tasks, and its rows on
the *lookup* side are replicated once per salt. Other keys are joined normally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from textpulse.operators.staging import cached, input_bytes, stage_with_metrics

# Target number of rows per salt value of a key.
ROWS_PER_SALT = 200_000
# Skip hot key detection for inputs smaller than this, since they cannot overload a task.
SALT_FROM_BYTES = 32 << 20
MAX_BROADCAST_BYTES = 128 << 20
# The equivalent row limit for tables with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000
# Skip size estimation for files this small: they can be broadcast even if they decompress to 30x their size.
SURELY_SMALL_BYTES = 4 << 20
# Prefiltering is only an optimization, so its broadcast limit is lower than that of a required join.
MAX_NARROWING_BYTES = 32 << 20


class LookupTable:
    """A lookup table with a unique ``key``. Uses a broadcast join if small enough, otherwise a salted join."""

    def __init__(self, entries: DataFrame, key: str):
        self._entries = entries
        self._key = key

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup table on its key."""
        if self._is_small:
            return facts.join(broadcast(self._entries), self._key, how)
        return salted_join(facts, self._entries, self._key, struct(*facts.columns), how)

    @cached_property
    def _is_small(self) -> bool:
        if input_bytes(self._entries) <= SURELY_SMALL_BYTES:
            return True
        (size_bytes,) = self._entries.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot and null keys in ``facts`` by a hash of ``spread_by``."""
    return _join_with_hot_keys(
        _find_hot_keys(facts, key), facts, lookup, key, spread_by, how
    )


def salted_shuffle_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join`` as a sort-merge join, for when both sides grow with the data and must not be broadcast.

    Spark estimates table size from file size, but repetitive text takes many times that space in a hash table.
    """
    return _join_with_hot_keys(
        _find_hot_keys(facts, key), facts, lookup, key, spread_by, how, merge=True
    )


def salted_join_with_counts(
    facts: DataFrame,
    key_counts: DataFrame,
    key: str,
    spread_by: Column | str,
    size: str,
) -> DataFrame:
    """Run a salted inner join of ``facts`` with a staged aggregate whose ``size`` column counts facts per key.

    Hot keys are derived from the aggregate, so ``facts`` is scanned only once.
    """
    hot_keys = (
        None
        if input_bytes(facts) < SALT_FROM_BYTES
        else _hot_keys_from_counts(key_counts, key, size)
    )
    return _join_with_hot_keys(hot_keys, facts, key_counts, key, spread_by, "inner")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a broadcast semi join on ``keys_df``, or return it unchanged if ``keys_df`` is too large.

    This reduces the input to a later join but does not replace it. ``keys_df`` should be staged or cached so
    that its size is known.
    """
    if input_bytes(keys_df) > MAX_NARROWING_BYTES:
        return df
    return df.join(broadcast(keys_df.select(key)), key, "left_semi")


@contextmanager
def repeated_join(
    facts: DataFrame, key: str, spread_by: str, lookup_rows: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same facts to successive lookups, for use in iterative algorithms.

    ``facts`` must be unique on ``key`` and ``spread_by``. It is partitioned and cached once, so each iteration
    transfers only its lookup. Numeric lookups with a known, small ``lookup_rows`` count are broadcast. The facts
    are then partitioned by ``spread_by``, where no value has more rows than a lookup, so grouping by it needs no
    shuffle. Otherwise, the facts are salted and sorted by the join key.
    """
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_ROWS:
        with cached(facts.repartition(spread_by)) as partitioned:
            partitioned.count()
            yield lambda lookup: partitioned.join(broadcast(lookup), key)
        return
    hot_keys = _find_hot_keys(facts, key)
    join_keys = [key] if hot_keys is None else [key, "salt"]
    salted = facts if hot_keys is None else _salt_facts(facts, hot_keys, key, spread_by)
    with cached(
        salted.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned:
        partitioned.count()

        def join_lookup(lookup: DataFrame) -> DataFrame:
            right = (
                lookup if hot_keys is None else _replicate_lookup(lookup, hot_keys, key)
            )
            return partitioned.join(right.hint("merge"), join_keys).drop("salt")

        yield join_lookup


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that need more than one task with their ``salts`` count, or None if there are none."""
    if input_bytes(facts) < SALT_FROM_BYTES:
        return None
    return _hot_keys_from_counts(
        facts.groupBy(key).agg(count("*").alias("n_facts")), key, "n_facts"
    )


def _hot_keys_from_counts(
    key_counts: DataFrame, key: str, size: str
) -> DataFrame | None:
    salt_counts = key_counts.select(key, ceil(col(size) / ROWS_PER_SALT).alias("salts"))
    hot_keys, metrics = stage_with_metrics(
        salt_counts.filter(col("salts") > 1), keys=count("*")
    )
    return hot_keys if metrics["keys"] else None


def _join_with_hot_keys(
    hot_keys: DataFrame | None,
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str,
    merge: bool = False,
) -> DataFrame:
    right = lookup if hot_keys is None else _replicate_lookup(lookup, hot_keys, key)
    right = right.hint("merge") if merge else right
    if hot_keys is None:
        return facts.join(right, key, how)
    return (
        _salt_facts(facts, hot_keys, key, spread_by)
        .join(right, [key, "salt"], how)
        .drop("salt")
    )


def _salt_facts(
    facts: DataFrame, hot_keys: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    row_hash = xxhash64(spread_by)
    salt = when(col(key).isNull(), row_hash).otherwise(
        pmod(row_hash, coalesce("salts", lit(1)))
    )
    return facts.join(hot_keys, key, "left").select(*facts.columns, salt.alias("salt"))


def _replicate_lookup(lookup: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    salts = sequence(lit(0), coalesce("salts", lit(1)) - 1)
    return lookup.join(hot_keys, key, "left").select(
        *lookup.columns, explode(salts).alias("salt")
    )
