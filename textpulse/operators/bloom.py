"""A blocked Bloom filter stored as a table, so building and probing are not limited by one machine's memory.

Each key hashes to one *block*, a row of eight 64-bit words, and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). At 24 keys per block, the filter uses about
3 bytes per key and has a false positive rate of about 3 in 10,000.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from textpulse import schemas

KEYS_PER_BLOCK = 24
WORD_COLUMNS = [f"word_{i}" for i in range(8)]
FILTER_SCHEMA = schemas.record(
    blocks=schemas.LONG, block=schemas.LONG, **dict.fromkeys(WORD_COLUMNS, schemas.LONG)
)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of ``key``. Every row stores the block count in ``blocks``."""
    keys = df.select(key).filter(col(key).isNotNull())
    num_blocks = keys.agg(approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    words = [
        bit_or(_bit_mask(key, i)).alias(word) for i, word in enumerate(WORD_COLUMNS)
    ]
    return keys.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        lit(num_blocks).alias("blocks"), *words
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    first_row = bloom_filter.select("blocks").first()
    if first_row is None:
        return df
    might_contain = reduce(
        and_,
        [
            col(word).bitwiseAND(_bit_mask(key, i)) != 0
            for i, word in enumerate(WORD_COLUMNS)
        ],
    )
    probed = df.withColumn("block", _block_index(key, first_row["blocks"])).join(
        bloom_filter, "block", "left"
    )
    return probed.filter(~coalesce(might_contain, lit(False))).select(*df.columns)


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: str, word_index: int) -> Column:
    position = shiftright(xxhash64(lit("bits"), key), 6 * word_index).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
