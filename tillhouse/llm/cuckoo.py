"""Cuckoo filters for 64-bit keys (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014).

A filter is a table of buckets with four 16-bit fingerprints each. It has no false negatives, has a false positive
rate of about 1 in 10,000 and, unlike a Bloom filter, supports deletion.
"""

import random
from collections.abc import Mapping

import numpy as np

SLOTS_PER_BUCKET = 4
FINGERPRINT_DTYPE = np.dtype("<u2")
EMPTY_SLOT = 0
MAX_EVICTIONS = 500
FINGERPRINT_HASH_MULTIPLIER = 0x5BD1E995


def _fingerprint(key):
    return (key >> 40) % 0xFFFF + 1


def _alternate_bucket(bucket, fingerprint, mask):
    """Return the fingerprint's other bucket. The mapping is symmetric, so relocation does not need the key."""
    return (bucket ^ fingerprint * FINGERPRINT_HASH_MULTIPLIER) & mask


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a fingerprint and must be rebuilt."""


class CuckooFilter:
    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, FINGERPRINT_DTYPE)
            .reshape(-1, SLOTS_PER_BUCKET)
            .copy()
        )
        self._mask = len(self._buckets) - 1
        self._chance = random.Random(0)

    @classmethod
    def of(cls, keys: list[int]) -> "CuckooFilter":
        """Build a filter from distinct `keys` with a load factor of at most 75%."""
        num_buckets = 1 << (len(keys) // (SLOTS_PER_BUCKET - 1)).bit_length()
        while True:
            cuckoo_filter = cls(
                bytes(num_buckets * SLOTS_PER_BUCKET * FINGERPRINT_DTYPE.itemsize)
            )
            try:
                for key in keys:
                    cuckoo_filter.insert(key)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def insert(self, key: int) -> None:
        fingerprint = _fingerprint(key)
        bucket = key & self._mask
        if self._replace(bucket, EMPTY_SLOT, fingerprint):
            return
        for _ in range(MAX_EVICTIONS):
            bucket = _alternate_bucket(bucket, fingerprint, self._mask)
            if self._replace(bucket, EMPTY_SLOT, fingerprint):
                return
            slot = self._chance.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
        raise FilterFullError

    def delete(self, key: int) -> None:
        """Delete an inserted key. Deleting a key that was never inserted may remove another key's fingerprint."""
        fingerprint = _fingerprint(key)
        bucket = key & self._mask
        if not self._replace(bucket, fingerprint, EMPTY_SLOT):
            self._replace(
                _alternate_bucket(bucket, fingerprint, self._mask),
                fingerprint,
                EMPTY_SLOT,
            )

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints


class ShardedFilters:
    """Filters for keys partitioned modulo `shards`, concatenated for vectorized lookups.

    A shard without a filter reports every key as possibly present.
    """

    def __init__(self, shards: int, filters: Mapping[int, bytes]):
        contents = [
            filters.get(shard, bytes(SLOTS_PER_BUCKET * FINGERPRINT_DTYPE.itemsize))
            for shard in range(shards)
        ]
        sizes = np.array(
            [
                len(content) // (SLOTS_PER_BUCKET * FINGERPRINT_DTYPE.itemsize)
                for content in contents
            ]
        )
        self._buckets = np.frombuffer(b"".join(contents), FINGERPRINT_DTYPE).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._firsts = np.cumsum(sizes) - sizes
        self._masks = sizes - 1
        self._unknown = np.array([shard not in filters for shard in range(shards)])

    def may_hold(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        fingerprints = _fingerprint(keys)
        offsets = self._firsts[shards]
        masks = self._masks[shards]
        maybe_present = self._unknown[shards]
        for buckets in (
            keys & masks,
            _alternate_bucket(keys & masks, fingerprints, masks),
        ):
            maybe_present |= (
                self._buckets[offsets + buckets] == fingerprints[:, None]
            ).any(axis=1)
        return maybe_present
