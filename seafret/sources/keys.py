"""Key lookups on a large table that avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    length,
    struct,
    to_json,
)

from seafret import settings
from seafret.functions.logic import all_of

_BROADCAST_BYTES_PER_ROW = 48


class KeySet:
    """The join keys of a cached or stored DataFrame. Probed tables must have the same key types.

    Small key sets are broadcast. For larger ones, a Bloom filter within the same size limit is
    broadcast instead, and only the rows that pass it are shuffled for the exact join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._wanted = rows.select(*keys)
        key_bytes = length(to_json(struct("*"))) + _BROADCAST_BYTES_PER_ROW
        n_keys, n_bytes = self._wanted.agg(count("*"), F.sum(key_bytes)).first()
        limit = settings.BROADCAST_BYTES.of(rows.sparkSession)
        self.is_small = (n_bytes or 0) <= limit
        self._n_words = min(n_keys, limit // _BROADCAST_BYTES_PER_ROW) or 1

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in this set."""
        if self.is_small:
            return null_safe_join(
                rows, broadcast(self._wanted), self._keys, "left_semi"
            )
        return null_safe_join(
            self._sifted(rows, "left_semi"), self._wanted, self._keys, "left_semi"
        )

    def others(self, rows: DataFrame, together_by: Sequence[str] = ()) -> DataFrame:
        """Return the unmatched ``rows``, rebalancing any shuffled ones on ``together_by``."""
        if self.is_small:
            return null_safe_join(
                rows, broadcast(self._wanted), self._keys, "left_anti"
            )
        false_positives = null_safe_join(
            self._sifted(rows, "left_semi"), self._wanted, self._keys, "left_anti"
        )
        return self._sifted(rows, "left_anti").unionByName(
            false_positives.hint("rebalance", *together_by)
        )

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        """Semi or anti join to the Bloom filter, where a key sets two bits of one 64-bit word."""
        hash_sql = f"xxhash64({', '.join(self._keys)})"
        word_index = expr(f"pmod({hash_sql} >> 12, {self._n_words})")
        mask = expr(
            f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))"
        )
        bloom_filter = self._wanted.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            mask.bitwiseAND(col("_bits")) == mask
        )
        return rows.join(broadcast(bloom_filter), might_contain, how)


def null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join on ``keys`` using null-safe equality."""
    join_condition = all_of(expr(f"own.{key} <=> other.{key}") for key in keys)
    return rows.alias("own").join(other_df.alias("other"), join_condition, how)
