"""NumPy hashing of word sequences: MinHash LSH bands and content-defined anchor windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txgate.llm.batches import lengths_to_offsets

# The odd number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def collision_probability(
    similarity: float, num_bands: int, rows_per_band: int
) -> float:
    """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
    return 1 - (1 - similarity**rows_per_band) ** num_bands


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) that achieves `recall` at `threshold`."""
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if collision_probability(threshold, num_bands, rows_per_band) >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the flattened, ASCII-lowercased words and text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    return tokens.dictionary_encode().filter(is_word), offsets


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a hash for each word, hashing each distinct word only once."""
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()]


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a signed hash for each [start, end) span of words."""
    spans = map(
        memoryview(word_hashes).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)


def compute_band_hashes(
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    shingle_size: int,
    num_bands: int,
    rows_per_band: int,
) -> np.ndarray:
    """Return a signed hash per paragraph and band, given the lengths of consecutive paragraphs.

    Lengths must be nonzero. A paragraph shorter than `shingle_size` words forms a single shingle.
    """
    shingle_counts = np.maximum(lengths - shingle_size + 1, 1)
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1]
    starts = np.arange(shingle_counts.sum()) + np.repeat(
        lengths_to_offsets(lengths)[:-1] - shingle_offsets, shingle_counts
    )
    last_word_indices = np.repeat(np.cumsum(lengths) - 1, shingle_counts)
    shingle_hashes = np.repeat(
        np.minimum(lengths, shingle_size), shingle_counts
    ).astype(np.uint64)
    for step in range(shingle_size):
        shingle_hashes = _mix_bits(
            shingle_hashes + word_hashes[np.minimum(starts + step, last_word_indices)]
        )

    band_hashes = np.tile(np.arange(num_bands, dtype=np.uint64), (len(lengths), 1))
    permuted = np.empty_like(shingle_hashes)
    for index in range(num_bands * rows_per_band):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", index) | 1)
        min_hashes = np.minimum.reduceat(
            np.multiply(shingle_hashes, multiplier, out=permuted), shingle_offsets
        )
        band_hashes[:, index // rows_per_band] = _mix_bits(
            band_hashes[:, index // rows_per_band] + min_hashes
        )
    return band_hashes.view(np.int64)


def select_anchor_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int, passage_size: int
) -> np.ndarray:
    """Return sparse window starts such that identical passages of `passage_size` words share a window.

    Each passage selects the position of its minimum shingle hash, modulo its number of windows,
    so neighbouring passages usually select the same window (Groot Koerkamp and Pibiri, "The
    mod-minimizer", 2024). Passages never cross the text boundaries given by `offsets`.
    """
    if len(word_hashes) < passage_size:
        return np.empty(0, np.int64)
    windows_per_passage = passage_size - window_size + 1
    shingle_size = min(window_size, 3 + (window_size - 3) % windows_per_passage)
    num_shingles = len(word_hashes) - shingle_size + 1
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for step in range(shingle_size):
        shingle_hashes = (
            shingle_hashes + word_hashes[step : step + num_shingles]
        ) * _HASH_MULTIPLIER
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    passage_starts = np.flatnonzero(remaining_words >= passage_size)
    min_offsets = sliding_argmin(shingle_hashes, passage_size - shingle_size + 1)[
        passage_starts
    ]
    is_anchor = np.zeros(len(word_hashes), bool)
    is_anchor[passage_starts + min_offsets % windows_per_passage] = True
    return np.flatnonzero(is_anchor)


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window, computed by window doubling."""
    min_offsets = np.zeros(len(values), np.int32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        left, right = values[:-step], values[step:]
        # Use branchless arithmetic, since an unpredictable branch is several times slower.
        min_offsets = min_offsets[:-step] + (right < left) * (
            min_offsets[step:] + step - min_offsets[:-step]
        )
        values = np.minimum(left, right)
        current_size = current_size + step
    return min_offsets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
