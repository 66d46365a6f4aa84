"""Kernels for building, sketching and intersecting sets of word shingles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltloom.llm.batches import Words

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_EMPTY_BIN = np.uint64(2**64 - 1)
_HASH_BITS = 48
_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than `width` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return [
        _hash_distinct_shingles(doc, width)
        for doc in words.by_text(hashes[words.codes])
    ]


def compute_similarity_sketches(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every element into a bin, and each bin keeps the minimum value from the first
    round that filled it. A set is finished once all its bins are filled, which takes one round for
    a large set. After `n_bins` rounds, each round assigns all elements to a single bin so that no
    bin stays empty. The fraction of matching bins in two sketches is an unbiased estimate of the
    sets' Jaccard similarity, with the same concentration bounds as independent MinHashes.
    """
    sketches = np.full((len(sets), n_bins), _EMPTY_BIN)
    sizes = np.array([len(members) for members in sets], np.int64)
    active_rows = np.flatnonzero(sizes)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    row_offsets = np.repeat(np.arange(len(sets)) * n_bins, sizes)
    for round_idx in range(2 * n_bins):
        if not len(active_rows):
            break
        hashes = _mix_hash(elements + np.uint64(round_idx * _GAMMA % 2**64))
        bin_ids = (
            (((hashes >> 32) * n_bins) >> 32).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = (hashes & (2**_HASH_BITS - 1)) | (round_idx << _HASH_BITS)
        np.minimum.at(sketches.reshape(-1), row_offsets + bin_ids, values)
        has_empty_bins = (sketches[active_rows] == _EMPTY_BIN).any(axis=1)
        if not has_empty_bins.all():
            active_mask = np.repeat(has_empty_bins, sizes[active_rows])
            elements = elements[active_mask]
            row_offsets = row_offsets[active_mask]
            active_rows = active_rows[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key for each band of adjacent bins by hashing its index and values."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    rows_per_band = sketches.shape[1] // n_bands
    for row in range(rows_per_band):
        keys = _mix_hash(keys * np.uint64(_GAMMA) + sketches[:, row::rows_per_band])
    return keys.view(np.int64)


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying incidence matrices."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    indices = [_build_incidence_indices(sets, common) for sets in (left, right)]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(1, len(left), len(right)))
    for start in range(0, len(common), chunk_size):
        width = min(chunk_size, len(common) - start)
        matrices = [np.zeros((len(sets), width), np.float32) for sets in (left, right)]
        for matrix, (rows, columns) in zip(matrices, indices):
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            matrix[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes


def _build_incidence_indices(
    sets: pa.ListArray, universe: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row (set) and column (element) indices of the incidence matrix, by column."""
    columns = (
        pc.index_in(sets.flatten(), value_set=pa.array(universe))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    order = np.argsort(columns)
    return rows[order], columns[order]


def _hash_distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(1, len(word_hashes) - width + 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= np.uint64(_GAMMA)
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)
