"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations, groupby


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def encode_utf8(text):
    return (text or "").encode()


def compute_duplicate_masks(sequences, width):
    """Return a mask per sequence marking the elements covered by a duplicate window."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + width] = [True] * width
    return masks


def mask_to_spans(mask):
    """Return the half-open (start, end) span of each run of true values."""
    runs = (
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(run[0], run[-1] + 1) for run in runs]


def remove_masked(sequence, mask):
    return [element for element, is_masked in zip(sequence, mask) if not is_masked]


def build_shingles(text, width=5):
    words = tuple(encode_utf8(text).lower().split())
    return {words[i : i + width] for i in range(max(len(words) - width, 0) + 1)} - {()}


def label_similar_sets(sets, threshold_pct):
    """Label each set with the lowest index in its connected component by Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_connected_components(rows, width=5, threshold_pct=75):
    """Return (id, shingle count, minimum id in the component) for each (id, text) row."""
    sets = [build_shingles(text, width) for _, text in rows]
    labels = label_similar_sets(sets, threshold_pct)
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    ]


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
    )


def build_ngram_index(items, width):
    """Map each word n-gram to the ids of the items that contain it."""
    index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            index.setdefault(words[i : i + width], set()).add(item_id)
    return index


def find_partial_contamination(rows, items, width, shingle_words, threshold_pct):
    """Like ``find_contamination``, but count matching shingles for every n-gram at every offset."""
    index = build_ngram_index(items, width)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for ngram, item_ids in index.items():
            size = min(shingle_words, len(ngram))
            slices = [slice(i, i + size) for i in range(len(ngram) - size + 1)]
            for i in range(len(words) - len(ngram) + 1):
                candidate = words[i : i + len(ngram)]
                if 100 * sum(
                    candidate[s] == ngram[s] for s in slices
                ) >= threshold_pct * len(slices):
                    hits.update(range(i, i + len(ngram)))
                    matched_ids.update(item_ids)
        results.append((doc_id, len(words), sorted(hits), sorted(matched_ids - {None})))
    return results


def find_contamination(rows, items, width=10):
    """Return (id, word count, matched word positions, matched item ids) for each (id, text) row."""
    index = build_ngram_index(items, width)
    results = []
    lengths = {len(ngram) for ngram in index}
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in index:
                    hits.update(range(i, i + length))
                    matched_ids.update(index[words[i : i + length]])
        results.append((doc_id, len(words), sorted(hits), sorted(matched_ids - {None})))
    return results
