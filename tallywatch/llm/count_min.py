"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A fixed-size sketch saturates and reports every item as repeated, while one wide enough for a large
corpus does not fit on a single machine, so the sketch is sharded. The high 32 bits of an item's
hash select its shard, and the low 32 bits, its *code*, select one cell in each row of that shard.

Each block sketches its own items. These sketches are nearly empty, so they are shuffled in sparse
form, as the codes whose cells they increment. One task merges all sketches of a shard and returns
to each block its codes with an estimated count of at least two. Counts are never underestimated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.blocks import (
    BUCKETED_RECORDS_SCHEMA,
    Block,
    Corpus,
    process_buckets,
    pack_by_bucket,
    unpack,
)
from tallywatch.llm.storage import store

# These settings give a false positive rate of about 1% for unique items.
DEPTH = 3
CELLS_PER_ITEM = 4.0

_CODE_DTYPE = np.dtype(np.uint32)
_HALF = np.uint64(32)
_LOWER_HALF = np.uint64(2**32 - 1)


def estimate_repeats(
    corpus: Corpus,
    hash_items: Callable[[Block], np.ndarray],
    cells_per_item: float = CELLS_PER_ITEM,
) -> DataFrame:
    """Sketch the 64-bit hashes from ``hash_items`` and return each block's candidate repeats."""
    num_shards = corpus.buckets

    def sketch_block(block: Block) -> pa.Table:
        keys = np.sort(_keys(hash_items(block), num_shards))
        # Counters saturate at two, so a hot key sends at most two codes per block to its shard.
        keep_mask = np.ones(len(keys), bool)
        keep_mask[2:] = keys[2:] != keys[:-2]
        return pack_by_bucket(
            block.number, keys[keep_mask].astype(_CODE_DTYPE), keys[keep_mask] >> _HALF
        )

    def merge_shard(shard: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_repeated = (
            estimate_counts(codes, max(int(len(codes) * cells_per_item), 1)) > 1
        )
        return is_repeated, codes[is_repeated] | np.uint64(shard << 32)

    return store(
        process_buckets(
            corpus.scan(sketch_block, BUCKETED_RECORDS_SCHEMA), _CODE_DTYPE, merge_shard
        ),
        "estimates",
    )


def may_repeat(hashes: np.ndarray, candidates: pa.Table, num_shards: int) -> np.ndarray:
    """Return a mask of the block's hashes that are among its ``estimate_repeats`` candidates."""
    keys = _keys(hashes, num_shards)
    repeated_keys = np.sort(unpack(candidates, np.dtype(np.uint64)))
    if not len(repeated_keys):
        return np.zeros(len(keys), bool)
    return repeated_keys.take(np.searchsorted(repeated_keys, keys), mode="clip") == keys


def estimate_counts(codes: np.ndarray, width: int) -> np.ndarray:
    """Add all codes to a ``DEPTH`` x ``width`` sketch and return each code's estimated count."""
    min_counts = np.full(len(codes), len(codes), np.uint32)
    for multiplier in np.random.default_rng(0).integers(
        2**64, size=DEPTH, dtype=np.uint64
    ):
        cells = (
            (codes * (multiplier | np.uint64(1)) >> _HALF) * np.uint64(width)
        ) >> _HALF
        cells = cells.view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, np.uint32(1))
        np.minimum(min_counts, counters[cells], out=min_counts)
    return min_counts


def _keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Build keys with the shard id in the high 32 bits and the code in the low 32 bits."""
    return ((hashes >> _HALF) * np.uint64(num_shards) & ~_LOWER_HALF) | (
        hashes & _LOWER_HALF
    )
