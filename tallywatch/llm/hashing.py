"""Hash functions for word windows and byte ranges."""

import numpy as np
import xxhash

from tallywatch.llm.batches import concat_ranges

# Odd multipliers from SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_RANGES_PER_BATCH = 2**16


def window_hashes(
    texts: list[bytes], width: int, pad_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word windows in order, and the window count per text.

    Words are separated by ASCII whitespace. With ``pad_short``, a text with at least one but fewer
    than ``width`` words is padded to a single window.
    """
    word_hashes = []
    for text in texts:
        words = text.split()
        if pad_short and words:
            words += [b""] * (width - len(words))
        word_hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )
    word_counts = np.array([len(words) for words in word_hashes])
    window_counts = np.maximum(word_counts - width + 1, 0)
    hashes = rolling_hashes(np.concatenate(word_hashes), width)
    return (
        hashes[concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)],
        window_counts,
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` values by repeatedly doubling the span."""
    hashes, span = values.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] * _GOLDEN
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[step:]
        mixed *= _SCRAMBLE
        hashes, span = mixed, span + step
    return hashes


def range_digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit digest of each ``text[start:end]`` as a row of two 64-bit integers."""
    digests = np.empty((len(starts), 2), np.uint64)
    for batch_start in range(0, len(starts), _RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        substrings = map(
            text.__getitem__, map(slice, starts[batch].tolist(), ends[batch].tolist())
        )
        packed = b"".join(map(xxhash.xxh3_128_digest, substrings))
        digests[batch] = np.frombuffer(packed, np.uint64).reshape(-1, 2)
    return digests
