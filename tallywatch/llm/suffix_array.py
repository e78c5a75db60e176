"""Distributed suffix array construction using the difference cover algorithm (DC3).

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort the triples at the *sampled* positions (those not divisible by three) and replace each
   triple with its rank to form the reduced string.
2. Recursively sort the suffixes of the reduced string, which ranks the sampled suffixes.
3. Merge in the remaining suffixes. Any two positions map to sampled positions under a common shift
   of at most two, so each comparison needs only two symbols and a rank.
4. Compute the longest common prefix (LCP) of adjacent suffixes.

Both sorts are sample sorts: splitters range-partition the records into buckets of bounded size,
Spark shuffles the records by bucket, and each bucket is sorted within a task. Suffixes are sorted
only up to the comparison depth, so the recursion has about ``log3(depth)`` levels regardless of
input size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import list_array, concat_ranges
from tallywatch.llm.blocks import choose_bucket_count
from tallywatch.llm.storage import store

SUFFIXES_PER_BUCKET = 200_000
_SAMPLES_PER_BUCKET = 32
_POSITIONS_PER_BATCH = 2**15

_TRIPLE_COLUMNS = ("string", "position", "symbol0", "symbol1", "symbol2")
_SUFFIX_COLUMNS = (
    "string",
    "position",
    "symbol0",
    "symbol1",
    "rank0",
    "rank1",
    "rank2",
)
_RANKS_SCHEMA = "string long, position long, rank long"
# Smallest shift that maps two positions to sampled positions, indexed by their remainders mod 3.
_COMPARISON_SHIFTS = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])

Records = dict[str, np.ndarray]
Expansion = Callable[[Records, np.ndarray], Records]


@dataclass(frozen=True)
class _Level:
    """Total symbol count and suffix comparison depth for one recursion level."""

    symbols: int
    depth: int

    def below(self) -> "_Level":
        return _Level(math.ceil(self.symbols * 2 / 3), math.ceil(self.depth / 3))


def sort_suffixes(strings_df: DataFrame) -> DataFrame:
    """Globally sort the suffixes of all (string, symbols, depths) rows.

    ``string`` is a unique numeric ID. ``symbols`` are non-negative and implicitly zero-padded.
    ``depths`` gives the number of symbols to compare at each position.

    Returns (string, position, rank, shared) rows. Ranks are ordered by the first ``max(depths)``
    symbols and may have gaps. ``shared`` is the maximum LCP length between a suffix and its two
    neighbours. A suffix on a bucket boundary has one row per bucket, each holding the LCP with the
    neighbour on that side.
    """
    num_symbols, max_depth = strings_df.agg(
        F.sum(F.size("symbols")), F.max(F.array_max("depths"))
    ).first()
    if not num_symbols:
        return strings_df.sparkSession.createDataFrame(
            [], f"{_RANKS_SCHEMA}, shared long"
        )
    return _rank_suffixes(
        strings_df.select("string", "symbols", "depths"), _Level(num_symbols, max_depth)
    )


def _rank_suffixes(strings_df: DataFrame, level: _Level) -> DataFrame:
    sampled_ranks_df = _rank_triples(strings_df, level)
    if level.depth > 3:
        sampled_ranks_df = _rank_suffixes(
            store(_collect_rank_arrays(sampled_ranks_df, "symbols"), "names"),
            level.below(),
        )
    return _merge_suffix_ranks(
        store(
            strings_df.join(_collect_rank_arrays(sampled_ranks_df, "ranks"), "string"),
            "ranks",
        ),
        level,
    )


def _reduced_string_positions(
    positions: np.ndarray, length: int, depth: int
) -> np.ndarray:
    """Map sampled positions to their indices in the reduced string.

    The reduced string holds the positions with remainder 1, then enough zero padding to terminate
    any comparison, then the positions with remainder 2.
    """
    return positions // 3 + (positions % 3 == 2) * (length // 3 + 1 + depth)


def _rank_triples(strings_df: DataFrame, level: _Level) -> DataFrame:
    """Rank the sampled triples. Equal triples share a rank, and the all-zero triple has rank 0."""

    def build_triples(row: Records, positions: np.ndarray) -> Records:
        # Position 0 is never sampled. Sampling one past the end instead ensures that every string
        # has at least one ranked triple.
        sampled_positions = positions[positions % 3 < 2] + 1
        reduced_positions = _reduced_string_positions(
            sampled_positions, len(row["symbols"]), level.depth
        )
        symbols = {
            f"symbol{shift}": _take_zero_padded(
                row["symbols"], sampled_positions + shift
            )
            for shift in range(3)
        }
        return {
            "string": np.full(len(reduced_positions), row["string"]),
            "position": reduced_positions,
            **symbols,
        }

    samples_df = _sample_records(
        strings_df, build_triples, _TRIPLE_COLUMNS, level.below().symbols
    )
    splitters = np.sort(
        _triple_keys(_select_splitters(samples_df, "symbol0", "symbol1", "symbol2"))
    )

    def assign_buckets(row: Records, positions: np.ndarray) -> Records:
        records = build_triples(row, positions)
        keys = _triple_keys(records)
        lower_bound, upper_bound = (
            np.searchsorted(splitters, keys, side) for side in ("left", "right")
        )
        # A hot triple becomes a splitter. Its duplicates all get the same rank, so they can be
        # salted across groups to avoid skew.
        return records | {
            "bucket": lower_bound + upper_bound,
            "salt": records["string"] * (lower_bound < upper_bound),
        }

    def rank_bucket(table: pa.Table) -> pa.Table:
        keys = _triple_keys(_table_to_records(table, _TRIPLE_COLUMNS))
        ranks = _first_rank(table) + np.unique(keys, return_inverse=True)[1]
        return table.select(["string", "position"]).append_column(
            "rank", [ranks * (keys != b"")]
        )

    bucketed_df = _expand_to_rows(
        strings_df,
        assign_buckets,
        _long_columns_ddl(*_TRIPLE_COLUMNS, "bucket", "salt"),
    )
    return bucketed_df.groupBy("bucket", "salt").applyInArrow(
        rank_bucket, _RANKS_SCHEMA
    )


def _merge_suffix_ranks(strings_df: DataFrame, level: _Level) -> DataFrame:
    """Rank all suffixes using the sampled suffix ranks. At the top level, also compute LCPs."""
    compute_lcp = "depths" in strings_df.columns

    def build_suffixes(row: Records, positions: np.ndarray) -> Records:
        def lookup_ranks(shifted_positions: np.ndarray) -> np.ndarray:
            reduced_positions = _reduced_string_positions(
                shifted_positions, len(row["symbols"]), level.depth
            )
            return _take_zero_padded(row["ranks"], reduced_positions) * (
                shifted_positions % 3 > 0
            )

        return (
            {"string": np.full(len(positions), row["string"]), "position": positions}
            | {
                f"symbol{shift}": _take_zero_padded(row["symbols"], positions + shift)
                for shift in range(2)
            }
            | {f"rank{shift}": lookup_ranks(positions + shift) for shift in range(3)}
        )

    # Unsampled suffixes have no rank, so these keys sort sampled and unsampled suffixes separately.
    next_rank = F.when(F.col("position") % 3 == 0, F.col("rank1"))
    samples_df = _sample_records(
        strings_df, build_suffixes, _SUFFIX_COLUMNS, level.symbols
    )
    unmerged_splitters = _select_splitters(
        samples_df, "rank0", "symbol0", next_rank, "string", "position"
    )
    splitters = _take_records(unmerged_splitters, _merged_order(unmerged_splitters))

    def assign_buckets(row: Records, positions: np.ndarray) -> Records:
        buckets = _count_smaller(splitters, build_suffixes(row, positions))
        # Emit each splitter to both adjacent buckets so every pair of neighbours shares a bucket.
        splitter_indices = np.flatnonzero(splitters["string"] == row["string"])
        splitter_indices = splitter_indices[
            np.isin(splitters["position"][splitter_indices], positions)
        ]
        buckets[splitters["position"][splitter_indices] - positions[0]] = (
            splitter_indices
        )
        output_positions = np.concatenate(
            [positions, splitters["position"][splitter_indices]]
        )
        records = build_suffixes(row, output_positions) | {
            "bucket": np.concatenate([buckets, splitter_indices + 1])
        }
        if compute_lcp:
            depths = np.minimum(
                row["depths"][output_positions], len(row["symbols"]) - output_positions
            )
            records["prefix"] = list_array(
                row["symbols"][concat_ranges(output_positions, depths)], depths
            )
        return records

    def rank_bucket(table: pa.Table) -> pa.Table:
        table = table.take(_merged_order(_table_to_records(table, _SUFFIX_COLUMNS)))
        ranks = _first_rank(table) + np.arange(len(table))
        ranked = table.select(["string", "position"]).append_column("rank", [ranks])
        if compute_lcp:
            return ranked.append_column("shared", [_max_adjacent_lcp(table["prefix"])])
        return ranked

    bucketed_df = _expand_to_rows(
        strings_df,
        assign_buckets,
        _long_columns_ddl(*_SUFFIX_COLUMNS, "bucket")
        + ", prefix array<long>" * compute_lcp,
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        rank_bucket, _RANKS_SCHEMA + ", shared long" * compute_lcp
    )


def _sort_keys(suffixes: Records, shift: np.ndarray | int) -> list[np.ndarray]:
    """Return the sort keys for a shift, most significant first. String ID and position break ties."""
    return [
        suffixes["symbol0"] * (shift > 0),
        suffixes["symbol1"] * (shift > 1),
        np.choose(shift, [suffixes["rank0"], suffixes["rank1"], suffixes["rank2"]]),
        suffixes["string"],
        suffixes["position"],
    ]


def _merged_order(suffixes: Records) -> np.ndarray:
    """Return the indices that sort the suffixes.

    Merges the three remainder classes pairwise, counting the suffixes that precede each suffix.
    """
    remainders = suffixes["position"] % 3
    num_preceding = np.zeros(len(remainders), np.int64)
    for remainder, other_remainder in ((0, 1), (1, 2), (2, 0)):
        indices = np.flatnonzero(
            (remainders == remainder) | (remainders == other_remainder)
        )
        indices = indices[
            np.lexsort(
                _sort_keys(
                    _take_records(suffixes, indices),
                    _COMPARISON_SHIFTS[remainder, other_remainder],
                )[::-1]
            )
        ]
        in_class = remainders[indices] == remainder
        num_preceding[indices] += np.where(
            in_class, np.arange(len(indices)), np.cumsum(in_class)
        )
    return np.lexsort([remainders, num_preceding])


def _count_smaller(splitters: Records, suffixes: Records) -> np.ndarray:
    """Count the splitters smaller than each suffix using a vectorised binary search."""
    low = np.zeros(len(suffixes["position"]), np.int64)
    high = low + len(splitters["position"])
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        pivots = _take_records(splitters, middle)
        probes = _take_records(suffixes, active)
        shift = _COMPARISON_SHIFTS[pivots["position"] % 3, probes["position"] % 3]
        is_smaller = np.zeros(len(middle), bool)
        for pivot, probe in zip(
            _sort_keys(pivots, shift)[::-1], _sort_keys(probes, shift)[::-1]
        ):
            is_smaller = (pivot < probe) | ((pivot == probe) & is_smaller)
        low[active[is_smaller]] = middle[is_smaller] + 1
        high[active[~is_smaller]] = middle[~is_smaller]
    return low


def _max_adjacent_lcp(prefixes: pa.ChunkedArray) -> np.ndarray:
    """Return each sorted prefix's maximum LCP length with the previous or next prefix."""
    prefixes = prefixes.combine_chunks()
    symbols = prefixes.values.to_numpy()
    starts = prefixes.offsets.to_numpy()
    limits = np.minimum(np.diff(starts)[:-1], np.diff(starts)[1:])
    lcp = np.zeros(len(limits), np.int64)
    active_pairs = np.flatnonzero(limits)
    while len(active_pairs):
        num_matched = lcp[active_pairs]
        active_pairs = active_pairs[
            symbols[starts[active_pairs] + num_matched]
            == symbols[starts[active_pairs + 1] + num_matched]
        ]
        lcp[active_pairs] += 1
        active_pairs = active_pairs[lcp[active_pairs] < limits[active_pairs]]
    return np.maximum(np.pad(lcp, (1, 0)), np.pad(lcp, (0, 1)))


def _sample_records(
    strings_df: DataFrame, expand: Expansion, columns: tuple[str, ...], num_records: int
) -> DataFrame:
    """Sample about ``_SAMPLES_PER_BUCKET`` records for each bucket needed to hold ``num_records``."""
    num_buckets = choose_bucket_count(
        strings_df.sparkSession, num_records, SUFFIXES_PER_BUCKET
    )
    fraction = num_buckets * _SAMPLES_PER_BUCKET / num_records

    def sample_batch(row: Records, positions: np.ndarray) -> Records:
        records = expand(row, positions)
        rng = np.random.default_rng([row["string"], positions[0]])
        return _take_records(records, rng.random(len(records["position"])) < fraction)

    return _expand_to_rows(strings_df, sample_batch, _long_columns_ddl(*columns))


def _select_splitters(samples_df: DataFrame, *sort_columns: Column | str) -> Records:
    """Sort the samples and collect only one splitter per bucket to the driver."""
    numbered_df = samples_df.orderBy(*sort_columns).withColumn(
        "number", F.monotonically_increasing_id()
    )
    splitters_df = numbered_df.filter(F.col("number") % _SAMPLES_PER_BUCKET == 0)
    return _table_to_records(splitters_df.toArrow(), tuple(samples_df.columns))


def _expand_to_rows(strings_df: DataFrame, expand: Expansion, schema: str) -> DataFrame:
    """Expand each string's arrays into rows, processing positions in bounded batches."""
    array_columns = [name for name in strings_df.columns if name != "string"]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, string_id in enumerate(batch["string"].to_pylist()):
                row = {
                    name: batch[name][index].values.to_numpy() for name in array_columns
                }
                length, row["string"] = len(row["symbols"]), string_id
                for start in range(0, length, _POSITIONS_PER_BATCH):
                    positions = np.arange(
                        start, min(start + _POSITIONS_PER_BATCH, length)
                    )
                    yield pa.record_batch(expand(row, positions))

    return strings_df.mapInArrow(expand_batches, schema)


def _collect_rank_arrays(ranks_df: DataFrame, output_column: str) -> DataFrame:
    """Aggregate rank rows into one array per string, filling missing positions with zeros."""

    def build_rank_array(table: pa.Table) -> pa.Table:
        positions = table["position"].to_numpy()
        values = np.zeros(positions.max() + 1, np.int64)
        np.maximum.at(values, positions, table["rank"].to_numpy())
        return pa.table(
            {
                "string": table["string"][:1],
                output_column: list_array(values, [len(values)]),
            }
        )

    return ranks_df.groupBy("string").applyInArrow(
        build_rank_array, f"string long, {output_column} array<long>"
    )


def _triple_keys(triples: Records) -> np.ndarray:
    """Encode triples as byte strings that preserve their sort order."""
    symbols = np.column_stack([triples[f"symbol{shift}"] for shift in range(3)])
    return symbols.astype(">i8").view("S24").ravel()


def _take_zero_padded(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the values at ``positions``, or zero for positions past the end."""
    return values.take(positions, mode="clip") * (positions < len(values))


def _first_rank(bucket: pa.Table) -> int:
    return (bucket["bucket"][0].as_py() << 32) + 1


def _table_to_records(table: pa.Table, columns: tuple[str, ...]) -> Records:
    return {name: table[name].to_numpy() for name in columns}


def _take_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def _long_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{name} long" for name in columns)
