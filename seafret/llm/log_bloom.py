"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count c is quantised to the level 1 + floor(log2 c), and the key is inserted once for every level
up to that. A lookup probes successive levels until the first miss. It never underestimates the
level, and overestimates it by d with a probability of about 0.01 ** d.
"""

from collections.abc import Iterator

import numpy as np

from seafret.llm.words import mix64

BITS_PER_ENTRY = 10
N_HASHES = 5


def build(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter from distinct 32-bit ``keys``, sized to fit their positive ``counts``."""
    levels = np.frexp(counts)[1]
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _iter_bit_positions(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe(bloom: bytes, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if the key is not found."""
    packed_bits = np.frombuffer(bloom, np.uint8)
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys) if bloom else 0)
    level = 0
    while len(active):
        level += 1
        all_set = np.ones(len(active), np.uint8)
        for positions in _iter_bit_positions(keys[active], level, 8 * len(packed_bits)):
            all_set &= packed_bits[positions >> 3] >> (positions & 7).astype(np.uint8)
        active = active[all_set.view(bool)]
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0)


def _iter_bit_positions(
    keys: np.ndarray, level: int, n_bits: int
) -> Iterator[np.ndarray]:
    hashes = mix64(keys.astype(np.uint64) + np.uint64(level << 32))
    probe_hashes = hashes.astype(np.uint32)
    strides = (hashes >> np.uint64(32)).astype(np.uint32)
    for _ in range(N_HASHES):
        yield probe_hashes * np.int64(n_bits) >> 32
        probe_hashes += strides
