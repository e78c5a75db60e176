"""Cluster near duplicates with an exact Jaccard similarity join on word shingles, using prefix trees.

Two similar sets share a token in the prefixes of their ordered paths (see ``shingle_sets``). Each
such token maps to a prefix group (the ``home`` column), and a set joins the groups of its prefix
tokens. Each group's sets are stored in a trie and joined in one traversal (see ``prefix_tree``),
which yields a spanning forest of the similarity graph without materialising all pairs. The forests
are then merged into connected components.

A group that is too large for one trie is hash-partitioned into overlapping chunks, which is enough
to connect a large cluster of near duplicates. A second pass compares the chunks pairwise, skipping
pairs in which both contain only members of the group's largest component. No match is missed, and
the cost of a hot cluster stays linear.

Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the
shingle size is a single shingle. A null text or one without words has no shingles and matches
nothing. Repeated rows are duplicates of each other. A component's id is null only if all of its ids
are null. Empty input gives empty output. Texts are never truncated, and other columns pass through.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.blocks import assign_addresses
from tallywatch.llm.columns import null_to_empty, sha256, unpack_columns, pack_columns
from tallywatch.llm.components import connected_components
from tallywatch.llm.joins import lookup_join
from tallywatch.llm.prefix_tree import PrefixTree
from tallywatch.llm.shingle_sets import build_ordered_paths, build_shingle_sets
from tallywatch.llm.storage import store, store_result
from tallywatch.operators.sharding import repartition_for_compute

# Fixed load per set, added to its token count. This bounds the number of sets in a chunk.
_LOAD_PER_SET = 200
_CELL_KEYS = ("home", "cell")


@dataclass(frozen=True)
class JoinParams:
    """Similarity join settings. ``chunk_load`` bounds the trie size and never affects the result."""

    shingle_words: int = 5
    percent: int = 75
    chunk_load: int = 100_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    params: JoinParams = JoinParams(),
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component."""
    component_id = F.when(F.col("size") > 0, F.col("leader.id")).otherwise(F.col("id"))
    rows, texts = _build_rows_and_texts(docs, id_column, text_column, params)
    return unpack_columns(
        lookup_join(rows, texts, "text_key", "left"),
        {"n_shingles": F.col("size"), "component_id": component_id},
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    params: JoinParams = JoinParams(),
) -> DataFrame:
    """Return the row with the smallest id in each connected component, unchanged."""
    has_words = null_to_empty(text_column).rlike(r"[^\x20\x09-\x0D]")
    row_number = F.row_number().over(
        Window.partitionBy("text_key").orderBy(F.asc_nulls_last("id"))
    )
    rows, texts = _build_rows_and_texts(
        docs.filter(has_words), id_column, text_column, params
    )
    # Exact duplicates are pruned before the shuffle, and the join reuses its partitioning.
    deduplicated = rows.withColumn("place", row_number).filter("place = 1")
    representatives = deduplicated.join(
        texts.filter("text_key = leader.text_key"), "text_key", "left_semi"
    )
    return unpack_columns(representatives).union(docs.filter(~has_words))


def _build_rows_and_texts(
    docs: DataFrame, id_column: str, text_column: str, params: JoinParams
) -> tuple[DataFrame, DataFrame]:
    """Return packed rows and a ``text_key`` lookup of set ``size`` and representative (``leader``)."""
    text = null_to_empty(text_column)
    rows = pack_columns(docs, id=F.col(id_column), text=text, text_key=sha256(text))
    return rows, store_result(
        lambda: _find_text_representatives(rows, params), "text-leaders"
    )


def _find_text_representatives(rows: DataFrame, params: JoinParams) -> DataFrame:
    corpus = assign_addresses(
        rows.groupBy("text_key").agg(
            F.min("id").alias("id"), F.first("text").alias("text")
        )
    )
    sets = build_shingle_sets(corpus, params.shingle_words, params.percent)
    roots = _find_components(build_ordered_paths(sets, params.percent), params)
    texts = corpus.rows.select(F.col("address").alias("node"), "text_key", "id")
    texts = store(
        _with_component_labels(texts.join(sets.drop("shingles"), "node"), roots),
        "labelled-texts",
    )
    sort_key = F.struct(F.isnull("id").alias("is_nameless"), "id", "text_key")
    representatives = texts.groupBy("label").agg(F.min(sort_key).alias("leader"))
    return lookup_join(texts, representatives, "label").select(
        "text_key", "size", "leader"
    )


def _find_components(paths: DataFrame, params: JoinParams) -> DataFrame:
    members = store(_build_prefix_groups(paths, params.percent), "home-members")
    chunk_counts = members.groupBy("home").agg(
        _chunk_count(F.lit(True), params).alias("chunks")
    )
    members = lookup_join(members, chunk_counts, "home")

    chunk_ids = F.array_distinct(
        F.array(_assign_chunk(F.col("chunks"), 0), _assign_chunk(F.col("chunks"), 1))
    )
    cells = members.withColumn("label", F.col("node")).withColumn(
        "cell", F.explode(chunk_ids)
    )
    roots = connected_components(_find_similarity_edges(cells, paths, params.percent))

    split_groups = members.filter("chunks > 1").drop("chunks")
    if split_groups.isEmpty():
        return roots
    cells = _build_unresolved_cells(
        store(_with_component_labels(split_groups, roots), "divided-homes"), params
    )
    return connected_components(
        roots.union(_find_similarity_edges(cells, paths, params.percent))
    )


def _build_prefix_groups(paths: DataFrame, percent: int) -> DataFrame:
    """Assign sets to groups by their prefix tokens, returning (home, node, load, is_indexed).

    At the first token that two similar sets share, both have at least ``percent`` of their size
    remaining. The smaller set has at least ``2 * percent / (100 + percent)`` remaining, and is
    *indexed* on that token. A token's group key (``home``) is its first indexed set, so the many
    tokens of one cluster map to only a few groups.
    """
    remaining = F.col("remaining")
    size = F.col("size")
    load = F.size("path") + _LOAD_PER_SET
    prefixes = (
        paths.select("node", "size", load.alias("load"), F.inline("path"))
        .filter(100 * remaining >= percent * size)
        .withColumn("is_indexed", (100 + percent) * remaining >= 2 * percent * size)
    )
    first_indexed = F.min(F.when(F.col("is_indexed"), F.col("node")))
    token_groups = (
        prefixes.groupBy("token")
        .agg(first_indexed.alias("home"), F.count("*").alias("sets"))
        .filter("home IS NOT NULL AND sets > 1")
    )
    return (
        lookup_join(prefixes, token_groups.drop("sets"), "token")
        .groupBy("home", "node", "load")
        .agg(F.max("is_indexed").alias("is_indexed"))
    )


def _build_unresolved_cells(members: DataFrame, params: JoinParams) -> DataFrame:
    """Build cells that pair each indexed set with all sets in its group, unless both are resolved.

    A set is *resolved* if it belongs to the group's largest component. The cells form a grid with
    chunks of indexed sets as rows and chunks of all sets as columns. On both axes, unresolved
    (``loose_*``) chunks come before resolved (``settled_*``) ones.
    """
    largest_components = (
        members.groupBy("home", "label")
        .count()
        .groupBy("home")
        .agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    )
    members = lookup_join(members, largest_components, "home")
    is_resolved = F.col("label") == F.col("largest")
    is_indexed = F.col("is_indexed")
    grid_sizes = members.groupBy("home").agg(
        _chunk_count(is_indexed & ~is_resolved, params).alias("loose_rows"),
        _chunk_count(is_indexed & is_resolved, params).alias("settled_rows"),
        _chunk_count(~is_resolved, params).alias("loose_columns"),
        _chunk_count(is_resolved, params).alias("settled_columns"),
    )
    members = lookup_join(members, grid_sizes.filter("loose_columns > 0"), "home")

    def assign_cells(sets: DataFrame, axis: str, other_axis: str) -> DataFrame:
        n_unresolved = F.col(f"loose_{axis}s")
        chunk_id = F.when(
            is_resolved, n_unresolved + _assign_chunk(F.col(f"settled_{axis}s"))
        ).otherwise(_assign_chunk(n_unresolved))
        n_replicas = F.col(f"loose_{other_axis}s") + F.col(f"settled_{other_axis}s") * (
            ~is_resolved
        ).cast("int")
        cell_id = F.shiftleft("row", 32) + F.col("column")
        return (
            sets.filter(n_replicas > 0)
            .withColumn(axis, chunk_id)
            .withColumn(other_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .select("home", "node", "label", cell_id.alias("cell"))
        )

    row_cells = assign_cells(members.filter(is_indexed), "row", "column")
    column_cells = assign_cells(members, "column", "row")
    return row_cells.union(column_cells).distinct()


def _find_similarity_edges(
    cells: DataFrame, paths: DataFrame, percent: int
) -> DataFrame:
    """Self-join each cell using a trie, and return (node, root) edges between the merged labels."""

    def join_cell(cell: pa.Table) -> pa.Table:
        labels = cell["label"].to_numpy()
        roots = _build_prefix_tree(cell).connect(labels, percent)
        return pa.table({"node": labels[roots < labels], "root": roots[roots < labels]})

    sets = cells.select(*_CELL_KEYS, "node", "label").join(paths, "node")
    sets = sets.select(
        *_CELL_KEYS, "label", "size", "path.holders", "path.token", "path.weight"
    )
    return (
        repartition_for_compute(sets, _CELL_KEYS)
        .groupBy(*_CELL_KEYS)
        .applyInArrow(join_cell, "node long, root long")
    )


def _build_prefix_tree(cell: pa.Table) -> PrefixTree:
    """Rank a cell's tokens in the global token order and build a trie of its sets."""
    list_columns = [
        cell[name].combine_chunks() for name in ("holders", "token", "weight")
    ]
    frequencies, tokens, weights = (
        column.flatten().to_numpy() for column in list_columns
    )
    order = np.lexsort([tokens, frequencies])
    is_new_token = np.append(True, tokens[order][1:] != tokens[order][:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_token) - 1
    paths = np.split(ranks, np.cumsum(list_columns[0].value_lengths().to_numpy())[:-1])
    return PrefixTree(paths, weights[order][is_new_token], cell["size"].to_numpy())


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("label", F.coalesce("root", "node")).drop("root")


def _chunk_count(condition: Column, params: JoinParams) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("load")).otherwise(0)) / params.chunk_load
    )


def _assign_chunk(n_chunks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("home", "node", F.lit(seed)), n_chunks)
