"""Near-duplicate vector detection with RaBitQ binary quantisation (Gao and Long, SIGMOD 2024).

A vector's *code* holds the signs of its coordinates after a random rotation, and its correction
*factor* is the cosine between the rotated vector and that code. Together they give an unbiased
estimate of the cosine similarity to any other vector, with a confidence bound. Exact similarity is
computed only for candidate pairs whose bound reaches the threshold.

The code's leading bits also assign the vector to a home *cell*; labels with more vectors use more
bits. Two close vectors differ only in bits where both coordinates are near zero, so each vector
also probes the cells obtained by flipping those bits (multi-probe search). Oversized cells are
split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from seafret.llm.components import (
    find_connected_components,
    merge_labels,
    with_component_ids,
)
from seafret.llm.parcels import pack, unpack
from seafret.llm.tables import materialise, with_group_aggregates
from seafret.llm.words import sizes_to_offsets

_QUANTISED_SCHEMA = "code binary, factor double, cells array<long>"
_MAX_CELL_BITS = 40
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings. Vectors match if their cosine similarity is at least ``min_cosine``.

    ``confidence`` (the width of the error bound) and ``reach`` (the probe radius), both in standard
    deviations, trade compute for recall. ``cell_rows`` is the target number of vectors per home
    cell. ``tile_rows`` bounds the rows per task and does not affect the result.
    """

    min_cosine: float = 0.98
    confidence: float = 5.0
    reach: float = 3.0
    cell_rows: int = 2048
    tile_rows: int = 16_384
    seed: int = 0

    def rotation(self, n_dims: int) -> np.ndarray:
        """Return a random isometry from ``n_dims`` dimensions into the next multiple of 64."""
        n_bits = math.ceil(n_dims / 64) * 64
        gaussian = np.random.default_rng(self.seed).normal(size=(n_bits, n_dims))
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(r.diagonal())).T

    def cells(self, rotated: np.ndarray, n_bits: int) -> pa.ListArray:
        """Return each vector's home cell, followed by the other cells it probes."""
        # If a boundary separates two matching vectors, one is within half their distance of it.
        max_sq_dist = self.reach**2 * (2 - 2 * self.min_cosine) / rotated.shape[1] / 4
        rows = np.arange(len(rotated))
        sq_dists = np.zeros(len(rotated))
        cells = (rotated[:, :n_bits] > 0) @ (1 << np.arange(n_bits))
        for bit in range(n_bits):
            flipped_sq_dists = sq_dists + rotated[rows, bit] ** 2
            in_range = flipped_sq_dists <= max_sq_dist
            rows = np.append(rows, rows[in_range])
            sq_dists = np.append(sq_dists, flipped_sq_dists[in_range])
            cells = np.append(cells, cells[in_range] ^ (1 << bit))
        row_order = np.argsort(rows, kind="stable")
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows)), cells[row_order]
        )

    def error_bounds(self, factors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return, per code, how far below ``min_cosine`` a matching pair's estimate may fall."""
        # Only the query component orthogonal to the quantised vector adds noise.
        orthogonal_sq_norm = 1 - max(self.min_cosine, 0) ** 2
        variances = orthogonal_sq_norm * np.maximum(factors**-2 - 1, 0) / (n_bits - 1)
        return self.confidence * np.sqrt(variances) + 1e-5


def binary_quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / math.sqrt(
        rotated.shape[1]
    )


def build_cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return one row per code whose dot product with a rotated unit vector estimates the cosine."""
    signs = 2.0 * np.unpackbits(codes, axis=1) - 1
    return (signs / (math.sqrt(signs.shape[1]) * factors[:, None])).astype(np.float32)


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each input row (vec_id, embedding, label).

    Only vectors with the same label and dimension are compared, and every match is verified in
    double precision. A vector never matches if it is null, empty or zero, contains a null or
    non-finite value, or has a null label. IDs need not be unique: duplicate rows match each other,
    and component_id is null only if every ID in the component is null. Extra columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    hash_cols = (
        xxhash64(lit(name), "label", vector).alias(name) for name in ("high", "low")
    )
    fingerprinted = vectors.select(
        "vec_id",
        when(is_valid, struct(*hash_cols)).alias("fingerprint"),
        "label",
        "embedding",
    )
    distinct_vectors = materialise(
        fingerprinted.filter(is_valid)
        .groupBy("fingerprint", "label", "embedding")
        .agg(count("*").alias("copies"))
        .withColumns(
            {"n_dims": size("embedding"), "node": monotonically_increasing_id()}
        )
    )
    matches = materialise(
        _search_cells(
            _build_quantised_index(distinct_vectors.drop("fingerprint"), config), config
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links")
    nodes = distinct_vectors.join(degrees, "node", "left").select(
        "fingerprint", "node", n_links
    )
    members = (
        fingerprinted.select("vec_id", "fingerprint")
        .join(nodes, "fingerprint")
        .drop("fingerprint")
    )
    valid_rows = with_component_ids(
        members, find_connected_components(matches.select("node", "root")), "vec_id"
    )
    invalid_rows = fingerprinted.filter(col("fingerprint").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    result = valid_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _build_quantised_index(nodes: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Add code, factor and cells columns to ``nodes`` and materialise the result."""

    @arrow_udf(_QUANTISED_SCHEMA)
    def encode(embeddings: pa.Array, cell_bits: pa.Array) -> pa.Array:
        shapes = np.column_stack([embeddings.value_lengths(), cell_bits])
        shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        parts = []
        for shape_id, (n_dims, n_bits) in enumerate(shapes.tolist()):
            vectors, norms = _to_scaled_matrix(embeddings.filter(shape_ids == shape_id))
            rotated = vectors / norms[:, None] @ config.rotation(n_dims)
            codes, factors = binary_quantise(rotated)
            codes = pack(codes.ravel(), np.full(len(codes), codes.shape[1]))
            columns = {
                "code": codes,
                "factor": factors,
                "cells": config.cells(rotated, n_bits),
            }
            parts.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(shape_ids, kind="stable"))
        )

    n_bits = ceil(log2(ceil(count("*") / config.cell_rows)))
    n_bits = least(n_bits, lit(_MAX_CELL_BITS)).alias("cell_bits")
    quantised = with_group_aggregates(nodes, ["label", "n_dims"], n_bits).withColumn(
        "coded", encode("embedding", "cell_bits")
    )
    return materialise(quantised.select(*nodes.columns, "coded.*"))


def _search_cells(quantised: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return the local match count and component root of each matched node in each tile."""
    cell_keys = ["label", "n_dims", "cell"]
    n_blocks = ceil(count("*") / config.tile_rows).alias("n_blocks")
    probes = with_group_aggregates(
        quantised.withColumn("cell", explode("cells")), cell_keys, n_blocks
    )
    tile_cols = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return (
        probes.withColumn("block", pmod(xxhash64("node"), col("n_blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(*quantised.columns, "cell", "block", *tile_cols)
        # Otherwise Spark reuses the join's partitioning and runs all of a cell's tiles in one task.
        .repartition(*cell_keys, "low", "high")
        .groupBy(*cell_keys, "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, config),
            "node long, root long, n_links long",
        )
    )


def _search_tile(tile: pa.Table, config: VectorSearchConfig) -> pa.Table:
    """Reduce a tile's matching pairs to node degrees and component roots within the task."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for queries, matches in _iter_similar_pairs(tile, config):
        np.add.at(n_links, queries, copies[matches])
        np.add.at(n_links, matches, copies[queries])
        components = merge_labels(components, queries, matches)
    return pa.table(
        {"node": nodes, "root": nodes[components], "n_links": n_links}
    ).filter(n_links > 0)


def _iter_similar_pairs(
    tile: pa.RecordBatch, config: VectorSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row index pairs. Each pair is emitted by only one tile."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    blocks = tile["block"].to_numpy()
    probed_cells = tile["cells"].flatten().to_numpy()
    home_cells = probed_cells[tile["cells"].offsets.to_numpy()[:-1]]
    probe_rows = tile["cells"].value_parent_indices().to_numpy()
    probe_keys = np.sort((probe_rows << _MAX_CELL_BITS) + probed_cells)
    indexed_rows = np.flatnonzero(home_cells == cell)

    vectors, norms = _to_scaled_matrix(tile["embedding"])
    rotated = (vectors / norms[:, None] @ config.rotation(vectors.shape[1])).astype(
        np.float32
    )
    factors = tile["factor"].to_numpy()[indexed_rows]
    estimators = build_cosine_estimators(
        unpack(tile["code"], np.uint8).reshape(len(tile), -1)[indexed_rows], factors
    )
    thresholds = (
        config.min_cosine - config.error_bounds(factors, rotated.shape[1])
    ).astype(np.float32)

    for start in range(0, len(tile), _QUERY_BATCH_SIZE):
        is_candidate = (
            rotated[start : start + _QUERY_BATCH_SIZE] @ estimators.T >= thresholds
        )
        rows = np.flatnonzero(is_candidate.any(1))
        columns = np.flatnonzero(is_candidate.any(0))
        left, right = start + rows, indexed_rows[columns]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(
            is_candidate[rows][:, columns] & (cosines >= config.min_cosine)
        )
        left, right = left[rows], right[columns]
        # If two vectors probe each other's home cell, count the pair only from the lower index.
        reverse_keys = (right << _MAX_CELL_BITS) + home_cells[left]
        is_mutual = (
            probe_keys.take(probe_keys.searchsorted(reverse_keys), mode="clip")
            == reverse_keys
        )
        should_emit = (~is_mutual | (left < right)) & (
            (blocks[left] == blocks[right]) == (low == high)
        )
        yield left[should_emit], right[should_emit]


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a matrix, along with its row norms.

    Each row is scaled by a power of two so that squaring cannot overflow.
    """
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.linalg.norm(vectors, axis=1)
