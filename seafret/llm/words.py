"""Vectorised word splitting and hashing for batches of texts.

A word is a run of characters other than the ASCII white space U+0009 to U+000D and U+0020. Words
and word sequences are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, sha2, substring, unhex

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at once. Intermediate arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_START_TOKEN = np.uint64(0x2545F4914F6CDD1D)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of ``text``, treating null as empty."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def iter_slices_by_bytes(
    texts: pa.Array, n_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` that exceed ``n_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // n_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each ``text`` column holds at most about ``n_bytes``."""
    return (
        batch[part]
        for batch in batches
        for part in iter_slices_by_bytes(batch["text"], n_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty = np.diff(offsets) > 0
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that diffuses each input bit over all 64 bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(tokens: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token, using fewer than ``n`` tokens at a text's start."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = tokens
    for _ in range(n - 1):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = _START_TOKEN
        hashes *= _HASH_MULTIPLIER
        hashes += tokens
    return hashes


@dataclass(frozen=True)
class Words:
    """Word boundaries in the concatenated UTF-8 bytes of a batch of texts.

    A line feed precedes and follows every text in ``data``. Text ``i`` begins at byte
    ``text_starts[i]`` and contains the words ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool) -> "Words":
        """Split ``texts`` into words, treating null as empty. ``lower`` lower-cases A-Z only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Trailing padding lets the hash read eight bytes from any position in a word.
        joined = b"\n".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        prefixes = blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes) + lengths.astype(np.uint64) * _START_TOKEN
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            )
            hashes[i] = int.from_bytes(digest.digest())
        return hashes
