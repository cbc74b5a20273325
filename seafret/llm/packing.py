"""Pack pieces into training sequences using bounded-space online best-fit bin packing."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from seafret.llm.tables import materialise

MAX_OPEN_BINS = 2048
PIECES_PER_SHARD = 50_000


class BestFitPacker:
    """Best-fit packer with at most ``n_open`` open bins; closes the fullest to open another.

    Bit ``f`` of a bitmask is set while some open bin has ``f`` units free. The lowest set bit at or
    above an item's size gives its best-fit bin, and the lowest set bit overall gives the fullest.
    """

    def __init__(self, capacity: int, n_open: int):
        self._capacity = capacity
        self._spare = n_open
        self._n_bins = 0
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of ``size`` and return its bin id and offset within that bin."""
        if fit_mask := self._free_bits >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._spare:
                self._take(_lowest_set_bit(self._free_bits))
            free_space, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if remaining := free_space - size:
            self._bins_by_free.setdefault(remaining, []).append(bin_id)
            self._free_bits |= 1 << remaining
            self._spare -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._spare += 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    n_open: int = MAX_OPEN_BINS,
    lane_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Pieces are hash-partitioned into shards of about ``lane_pieces`` rows. Each shard is packed by
    one task using only the ``length`` values, in batches of ``n_open`` sorted longest first, and
    wastes about one sequence. Duplicate rows and null ids are packed like any others, and the
    result does not depend on input order or partitioning. Other columns are preserved and existing
    placements are overwritten. A piece with a null or zero length uses no space and gets a null
    placement. Raises ``ValueError`` if a length is negative or exceeds ``capacity``.
    """
    if n_open < 1:
        raise ValueError("at least one bin must be open")
    piece = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("n")
    key_columns = {"digest": xxhash64(to_json("piece")), "task": spark_partition_id()}
    unplaced = pieces.drop("sequence_id", "offset")
    indexed = materialise(unplaced.select(piece, row_id).withColumns(key_columns))
    lengths = indexed.select("n", "piece.length", *key_columns).filter(
        col("length") != 0
    )
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = lengths.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        batch_ids = np.arange(len(shard)) // n_open
        shard = shard.take(np.lexsort((-shard["length"].to_numpy(), batch_ids)))
        packer = BestFitPacker(capacity, n_open)
        bin_ids, offsets = np.array(
            [packer.place(size) for size in shard["length"].to_pylist()]
        ).T
        sequence_ids = (key[0].as_py() << 32) + bin_ids
        return pa.table(
            {"n": shard["n"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_shards = max(1, math.ceil(n_pieces / lane_pieces))
    placements = (
        _with_shuffle_key(lengths)
        .withColumn("lane", pmod("turn", lit(n_shards)))
        .groupBy("lane")
        .applyInArrow(pack_shard, "n long, sequence_id long, offset long")
    )
    return indexed.join(placements, "n", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``token_ids``, plus ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _with_shuffle_key(lengths: DataFrame) -> DataFrame:
    """Add the shuffle key ``turn``, a hash of each piece's ``digest`` and occurrence number.

    Duplicates are numbered per task to avoid putting all copies of a piece in one window partition.
    """
    key_columns = ["digest", "task"]
    running_count = F.sum("count").over(Window.partitionBy("digest").orderBy("task"))
    task_offsets = (
        lengths.groupBy(*key_columns)
        .count()
        .withColumn("n_earlier", running_count - col("count"))
    )
    task_offsets = materialise(
        task_offsets.filter(col("n_earlier") > 0), size_of=lengths
    )
    rank_in_task = row_number().over(Window.partitionBy(*key_columns).orderBy("n"))
    shuffle_key = xxhash64(
        "digest", coalesce("n_earlier", lit(0)) + rank_in_task
    ).alias("turn")
    return lengths.join(task_offsets, key_columns, "left").select(
        "n", "length", shuffle_key
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
