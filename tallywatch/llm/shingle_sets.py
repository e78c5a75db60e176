"""Convert texts to sets of word shingles, globally ordered by ascending document frequency.

Shingles unique to one text sort first and never contribute to an overlap, so only their count is
kept. Shingles that occur in exactly the same texts are adjacent in the order and always match
together, so they are merged into one weighted *token*. This compresses a set from hundreds of
shingles to a few tokens while keeping overlaps exact. Shingles are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm import count_min
from tallywatch.llm.batches import list_array
from tallywatch.llm.blocks import Block, Corpus
from tallywatch.llm.hashing import window_hashes
from tallywatch.llm.joins import lookup_join
from tallywatch.llm.storage import store


def build_shingle_sets(
    corpus: Corpus, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return (node, size, shingles) for each text, where ``node`` is the text's address.

    ``shingles`` excludes those that the count-min sketch proves unique. It is empty if too few
    remain for the text to reach a similarity of ``threshold_pct`` with any other text.
    """
    n_shards = corpus.buckets

    def prefilter_shingles(block: Block, estimates: pa.Table) -> pa.Table:
        shingle_sets = _distinct_shingle_hashes(block, shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        maybe_shared = count_min.may_repeat(hashes, estimates, n_shards)
        shared_counts = np.bincount(
            set_indices[maybe_shared], minlength=len(shingle_sets)
        )
        can_match = 100 * shared_counts >= threshold_pct * sizes
        shingles = list_array(
            hashes[maybe_shared & can_match[set_indices]].view(np.int64),
            shared_counts * can_match,
        )
        return pa.table({"node": block.addresses, "size": sizes, "shingles": shingles})

    estimates_df = count_min.estimate_repeats(
        corpus,
        lambda block: np.concatenate(_distinct_shingle_hashes(block, shingle_words)),
    )
    sets_df = corpus.revisit(
        estimates_df, prefilter_shingles, "node long, size long, shingles array<long>"
    )
    return store(sets_df, "shingle-sets")


def build_ordered_paths(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return (node, size, path) for sets that share at least ``threshold_pct`` of their shingles.

    A path is an array of (holders, token, weight, remaining) in the global order. ``holders`` is
    the token's document frequency, and ``remaining`` is the total weight from this token to the
    end of the path.
    """
    exploded_df = sets_df.select("node", "size", F.explode("shingles").alias("shingle"))
    tokens_df = (
        exploded_df.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("token")
        )
        .filter("holders > 1")
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("token")
    )
    path_entry = F.struct("holders", "token", "weight", "remaining")
    paths_df = (
        lookup_join(exploded_df, tokens_df, "shingle", counted_in="holders")
        .groupBy("node", "size", "holders", "token")
        .agg(F.count("*").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(path_entry)).alias("path"))
        .filter(100 * F.col("path")[0]["remaining"] >= threshold_pct * F.col("size"))
    )
    return store(paths_df, "paths")


def _distinct_shingle_hashes(block: Block, shingle_words: int) -> list[np.ndarray]:
    lowercased = [text.lower() for text in block.texts]
    hashes, counts = window_hashes(lowercased, shingle_words, pad_short=True)
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]
