"""Executor-side MinHash helpers: compute signatures, prune candidate pairs and compare exact shingle sets."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
SIGNATURE_DTYPE = np.dtype("<u2")
PAIR_BATCH_SIZE = 1 << 15
# 2^64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are near duplicates if their shingles of `shingle_words` words have a Jaccard similarity of at least
    `percent`. The probability that a pair shares none of the LSH `bands` is 2.3e-6 at the default threshold and 5e-9
    at 80% similarity. Signatures are compared `batch` values at a time, and a pair is pruned once its posterior
    probability of meeting the threshold falls below that batch's share of `miss_probability`.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_values: int = 5
    batch: int = 30
    miss_probability: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum number of matches required, keyed by the number of signature values compared.

        With a uniform prior and m matches among n, the similarity follows Beta(m + 1, n - m + 1), whose upper tail
        at t is the probability of at most m successes in n + 1 trials with success probability t. See Satuluri and
        Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
        """
        batch_ends = [*range(self.batch, self.values, self.batch), self.values]
        t = self.percent / 100
        batch_miss_probability = self.miss_probability / len(batch_ends)

        def compute_min_matches(n: int) -> int:
            tails = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(tail < batch_miss_probability for tail in tails)

        return {n: compute_min_matches(n) for n in batch_ends}

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per signature value, each defining a permutation of the 32-bit hashes."""
        seeds = [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(self.values)]
        return np.array(seeds, np.uint32)


def _tokenize(text: bytes | None) -> list[bytes]:
    """Split text into lowercase words. On bytes, `lower` and `split` only handle ASCII letters and whitespace."""
    return (text or b"").lower().split()


def sketch(similarity: SimilarityConfig, texts: list[bytes | None]) -> list[tuple]:
    """Return a `SKETCH_SCHEMA` tuple per text. Equal word sequences share a digest; it is null if there are no words."""
    tokenized = {idx: words for idx, words in enumerate(map(_tokenize, texts)) if words}
    shingle_sets = [
        _shingle_hashes(words, similarity.shingle_words) for words in tokenized.values()
    ]
    sketches = [(0, None, None)] * len(texts)
    for (idx, words), hashes, signature in zip(
        tokenized.items(),
        shingle_sets,
        _minhash_signatures(similarity, shingle_sets),
        strict=True,
    ):
        sketches[idx] = (
            len(hashes),
            hashlib.sha256(b" ".join(words)).digest()[:16],
            signature.tobytes(),
        )
    return sketches


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (
            shingles ^ shingles >> 29 ^ word_hashes[offset : offset + n_shingles]
        ) * HASH_MULTIPLIER
    return _sorted_unique(shingles)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _minhash_signatures(
    similarity: SimilarityConfig, shingle_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under each permutation."""
    min_hashes = np.empty((similarity.values, len(shingle_sets)), np.uint32)
    if shingle_sets:
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | 1
        offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
        permuted = np.empty_like(hashes)
        for multiplier, row in zip(similarity.multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets, out=row
            )
    return min_hashes.T.astype(SIGNATURE_DTYPE)


def filter_candidate_pairs(
    similarity: SimilarityConfig, signatures: np.ndarray, pairs: np.ndarray, band: int
) -> np.ndarray:
    """Return the row index `pairs` whose signatures meet every batch threshold and share no band before `band`."""
    filtered_batches = [pairs[:0]]
    for offset in range(0, len(pairs), PAIR_BATCH_SIZE):
        candidates = pairs[offset : offset + PAIR_BATCH_SIZE]
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in similarity.least_matches.items():
            matches += (
                signatures[candidates[:, 0], start:end]
                == signatures[candidates[:, 1], start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
            if not len(candidates):
                break
        prior_bands = signatures[:, : band * similarity.band_values].reshape(
            len(signatures), band, similarity.band_values
        )
        filtered_batches.append(
            candidates[
                ~(prior_bands[candidates[:, 0]] == prior_bands[candidates[:, 1]])
                .all(axis=2)
                .any(axis=1)
            ]
        )
    return np.concatenate(filtered_batches)


class ShingleSets:
    """Exact shingle sets for texts with at least one word. Shingles are dictionary-encoded to avoid collisions."""

    def __init__(self, similarity: SimilarityConfig, texts: list[bytes]):
        width = similarity.shingle_words
        padded = [
            words + [b""] * (width - len(words)) for words in map(_tokenize, texts)
        ]
        word_ids = (
            pa.array(padded, pa.list_(pa.large_binary()))
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        windows = np.ascontiguousarray(sliding_window_view(word_ids, width))
        shingles = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        ends = accumulate(map(len, padded))
        self._sets = [
            _sorted_unique(shingle_ids[end - len(words) : end - width + 1])
            for words, end in zip(padded, ends)
        ]
        self._marked = np.zeros(len(windows), bool)
        self._percent = similarity.percent

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in `candidates` that meet the Jaccard threshold against the text at `query_idx`."""
        query_set = self._sets[query_idx]
        candidate_sets = [self._sets[idx] for idx in candidates]
        sizes = np.array([len(shingles) for shingles in candidate_sets])
        self._marked[query_set] = True
        n_shared = np.add.reduceat(
            self._marked[np.concatenate(candidate_sets)],
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        self._marked[query_set] = False
        return candidates[
            100 * n_shared >= self._percent * (len(query_set) + sizes - n_shared)
        ]
