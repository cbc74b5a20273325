"""Pack hashed keys into binary messages to reduce shuffle size.

A corpus has about as many distinct shingles or n-grams as it has words, so one row per key would
make the shuffle several times larger than the corpus. Instead, each task pre-aggregates its key
counts and sends one message to each bucket (a key range). A key reaches its bucket at most once per
sender, regardless of its frequency. The bucket responds with one value per key, without repeating
the keys.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seafret.llm.words import sizes_to_offsets

MESSAGE_SCHEMA = "bucket long, sender long, keys binary, counts binary"
RESPONSE_SCHEMA = "sender long, bucket long, values binary"

_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class KeySpace:
    """Partitions hashes into ``2 ** bucket_bits`` buckets, with keys serialised as ``key_type``.

    With 32-bit keys, the collision rate is about 3 in 10,000 at any corpus size.
    """

    bucket_bits: int
    key_type: type

    @classmethod
    def for_corpus(cls, n_bytes: int | None, key_type: type) -> "KeySpace":
        """Size the key space so one bucket, or an equal share of the texts, fits in task memory."""
        n_buckets = max(_MIN_BUCKETS, (n_bytes or 0) / _TEXT_BYTES_PER_BUCKET)
        return cls(math.ceil(math.log2(n_buckets)), key_type)

    @property
    def n_buckets(self) -> int:
        """The number of buckets."""
        return 1 << self.bucket_bits

    @property
    def _key_bits(self) -> int:
        return min(64, self.bucket_bits + np.iinfo(self.key_type).bits)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate ``hashes`` to the leading bits that fit in a bucket id plus a serialised key."""
        return hashes >> np.uint64(64 - self._key_bits)

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id of each key."""
        return (keys >> np.uint64(self._key_bits - self.bucket_bits)).astype(np.int64)

    def parcels(
        self, sender: int, keys: np.ndarray, counts: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Pack ascending, distinct ``keys`` and optional ``counts`` into one message per bucket."""
        buckets, sizes = np.unique(self.buckets(keys), return_counts=True)
        null_counts = pa.nulls(len(sizes), pa.binary())
        columns = {
            "bucket": buckets,
            "sender": np.full(len(sizes), sender, np.int64),
            "keys": pack(keys.astype(self.key_type), sizes),
            "counts": (
                null_counts if counts is None else pack(counts.astype(np.uint32), sizes)
            ),
        }
        return pa.record_batch(columns)

    def totals(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum the counts in one bucket's ``messages`` by key.

        Return the distinct keys, their totals, and each received key's index in the distinct keys.
        """
        keys, inverse = np.unique(
            unpack(messages["keys"], self.key_type), return_inverse=True
        )
        counts = np.bincount(inverse, unpack(messages["counts"], np.uint32))
        return keys, counts.astype(np.int64), inverse

    def replies(self, messages: pa.Table, values: np.ndarray) -> pa.Table:
        """Pack ``values``, one per key in ``messages``, into responses to the senders."""
        sizes = (
            pc.binary_length(messages["keys"]).to_numpy()
            // np.dtype(self.key_type).itemsize
        )
        return messages.select(["sender", "bucket"]).append_column(
            "values", pack(values, sizes)
        )


def unpack_responses(responses: pa.Table, value_type: type) -> np.ndarray:
    """Return one sender's response values, in the order of the keys it sent."""
    return unpack(responses.sort_by("bucket")["values"], value_type)


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` with the given ``sizes`` into one binary value each."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack(packed: pa.ChunkedArray, value_type: type) -> np.ndarray:
    """Decode the binary values in ``packed`` into one flat array, preserving order."""
    return np.frombuffer(b"".join(packed.to_pylist()), value_type)
