"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from textpulse.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class HashDirectory:
    """Maps the first ``depth`` bits of a key, its *slot*, to a bucket.

    The bucket of a slot with local depth ``d`` holds the contiguous range of keys that share the slot's first ``d``
    bits. A bucket's id is the index of its first slot.
    """

    local_depths: np.ndarray

    @classmethod
    def grown(cls, prefix_loads: np.ndarray, capacity: int) -> HashDirectory:
        """Build a directory from one bucket by splitting buckets over capacity, doubling the directory as needed.

        ``prefix_loads`` holds the byte count for every key prefix of a fixed length. That length caps the split depth.
        """
        directory = cls(np.zeros(1, np.int64))
        while True:
            depths = directory.local_depths
            needs_split = (directory.loads(prefix_loads) > capacity) & (
                1 << depths < len(prefix_loads)
            )
            if not needs_split.any():
                return directory
            if depths[needs_split].max() == directory.depth:
                depths = np.repeat(depths, 2)
                needs_split = np.repeat(needs_split, 2)
            directory = cls(depths + needs_split)

    @property
    def depth(self) -> int:
        """The global depth."""
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return the bucket id for each slot."""
        unused_bits = self.depth - self.local_depths
        return np.arange(len(unused_bits)) >> unused_bits << unused_bits

    def loads(self, prefix_loads: np.ndarray) -> np.ndarray:
        """Return the size in bytes of each slot's bucket."""
        buckets = self.buckets()
        return np.bincount(
            buckets, prefix_loads.reshape(len(buckets), -1).sum(axis=1)
        ).astype(np.int64)[buckets]

    def assigned(
        self, prefix_loads: np.ndarray, capacity: int, num_tasks: int
    ) -> pa.Table:
        """Return the directory as a table, including each bucket's number of ``pages`` and its ``owner`` task.

        Each task is assigned a contiguous range of buckets with roughly the same total load.
        """
        buckets = self.buckets()
        loads = self.loads(prefix_loads)
        slots = np.arange(len(buckets))
        load_offsets = lengths_to_offsets(
            np.where(slots == buckets, np.minimum(loads, capacity), 0)
        )
        return pa.table(
            {
                "slot": slots,
                "local_depth": self.local_depths,
                "bucket": buckets,
                "pages": np.maximum(1, -(-loads // capacity)),
                "owner": (
                    load_offsets[buckets] / (load_offsets[-1] + 1) * num_tasks
                ).astype(np.int32),
            }
        )
