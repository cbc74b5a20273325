"""Exact Jaccard similarity self-join on word shingles, for grouping or counting near duplicates.

1. Identical texts are deduplicated into one *node*, and shingle frequencies are counted over nodes.
2. Prefix filtering: two similar sets must share one of their rarest shingles (their *prefixes*).
   Nodes with the same prefix shingle go to the *block* keyed by their smallest node ID, so every
   matching pair shares a block.
3. A task builds an inverted index for a block and runs a T-occurrence search for the nodes that
   reach the required overlap with each node. It skips nodes that are already connected.
4. A block too large for one task is searched in *chunks*. A second pass covers the cross-chunk
   pairs that are still unconnected, so a very large group of near duplicates takes linear work.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from seafret.llm.components import (
    find_connected_components,
    with_component_ids,
    with_roots,
)
from seafret.llm.divide_skip import InvertedIndex
from seafret.llm.parcels import (
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    KeySpace,
    unpack_responses,
)
from seafret.llm.tables import materialise, with_group_aggregates
from seafret.llm.words import (
    Words,
    fingerprint,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    segment_sums,
)
from seafret.sources.keys import KeySet

CHUNK_SHINGLES = 750_000

# Fixed weight added to each node's shingle count, which also bounds the nodes per chunk.
_NODE_OVERHEAD = 1000
# Approximate number of nodes replicated to every chunk of a block to connect groups across chunks.
_N_BRIDGE_NODES = 8
_NODE_SCHEMA = "node long, fingerprint binary, n_shingles long, prefix array<long>, n_core long, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive and threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the text offsets."""
        words = Words.of(texts, lower=True)
        sizes = np.diff(words.offsets)
        is_complete = offsets_to_positions(words.offsets) >= np.repeat(
            np.minimum(sizes, self.width) - 1, sizes
        )
        shingles = hash_ngrams(words.hashes(), words.offsets, self.width)[is_complete]
        offsets = sizes_to_offsets(segment_sums(is_complete, words.offsets))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return shingles[is_first_occurrence], sizes_to_offsets(
            segment_sums(is_first_occurrence, offsets)
        )

    def required_overlap(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the number of shingles that sets of these sizes must share to match."""
        numerator, denominator = self._ratio()
        return -(-numerator * (sizes + other_sizes) // (numerator + denominator))

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs to match a set of any size."""
        numerator, denominator = self._ratio()
        return -(-numerator * sizes // denominator)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the row's connected component, including its own.
    Matching ignores ASCII case. A text shorter than the shingle width forms one shingle; a null or
    blank text has none and never matches. IDs need not be unique: duplicate rows each get a result,
    and component_id is null only if every ID in the component is null. Extra columns are ignored,
    and empty input gives empty output. ``chunk_shingles`` bounds the work per search and does not
    affect the result.
    """
    return _groups(docs, config, chunk_shingles).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest doc_id is kept; if several rows share that ID, only one is kept.
    """
    groups = _groups(docs, config, chunk_shingles)
    # Materialise first, or the aggregate stops Spark splitting a skewed group in the upstream join.
    retained_keys = materialise(
        materialise(groups.filter(col("doc_id").eqNullSafe(col("component_id"))))
        .groupBy("root", "doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
        .select(struct("doc_id", "fingerprint").alias("key"))
    )
    # Fingerprint and shuffle texts only for IDs that have at least one row to drop.
    dropped_ids = groups.select("doc_id").exceptAll(retained_keys.select("key.doc_id"))
    affected_ids = KeySet(materialise(dropped_ids.distinct()), ["doc_id"])
    dedup_key = struct("doc_id", fingerprint(col("text")).alias("fingerprint"))
    affected_rows = affected_ids.matches(docs).select(
        dedup_key.alias("key"), struct("*").alias("row")
    )
    retained_rows = (
        affected_rows.dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )
    return affected_ids.others(docs).union(retained_rows)


def count_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return doc_id and the match count ``n_links`` for each row of ``docs`` (doc_id, text).

    Texts match as in ``find_near_duplicate_groups``: duplicate rows match each other, and null or
    blank texts never match. Exact duplicates are counted without being compared. Every matching
    pair of distinct texts must be found, so the cost grows with the number of pairs, but the work
    is spread over bounded tiles and the pairs are never shuffled.
    """
    members, nodes, blocks = _build_index(docs, config, chunk_shingles)
    copies = members.groupBy("fingerprint").agg(count("*").alias("copies"))
    nodes = nodes.join(copies, "fingerprint")
    # The number of blocks collected per node is bounded by its prefix length.
    blocks_by_node = blocks.groupBy("node").agg(collect_list("block").alias("blocks"))
    texts = nodes.select("node", "copies", "text").dropna().hint("merge")
    tile_cols = least("chunk", "partner").alias("low"), greatest(
        "chunk", "partner"
    ).alias("high")
    degrees = (
        blocks.join(blocks_by_node, "node")
        .join(texts, "node")
        .withColumn("chunk", _hashed_partition_ids("n_chunks")[0])
        .withColumn("partner", explode(_all_partition_ids("n_chunks")))
        .select("block", *tile_cols, "chunk", "node", "copies", "blocks", "text")
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: _compute_degrees(tile, config), "node long, n_links long"
        )
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    n_exact_duplicates = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
    n_links = (n_exact_duplicates + coalesce("n_links", lit(0))).alias("n_links")
    counts_by_text = materialise(
        nodes.join(degrees, "node", "left").select("fingerprint", n_links)
    )
    return members.join(counts_by_text, "fingerprint").select("doc_id", "n_links")


def _build_index(
    docs: DataFrame, config: SimilarityConfig, chunk_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialise each row's fingerprint, each fingerprint's node, and each node's blocks."""
    texts = docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"), "text")
    members = materialise(
        texts.select("doc_id", "fingerprint", octet_length("text").alias("n_bytes"))
    )
    key_space = KeySpace.for_corpus(members.agg(F.sum("n_bytes")).first()[0], np.uint32)
    nodes = materialise(_build_nodes(texts.drop("doc_id"), config, key_space))
    return (
        members,
        nodes,
        materialise(_build_blocks(nodes, chunk_shingles), size_of=nodes),
    )


def _groups(
    docs: DataFrame, config: SimilarityConfig, chunk_shingles: int
) -> DataFrame:
    members, nodes, blocks = _build_index(docs, config, chunk_shingles)
    roots = find_connected_components(
        _search_tiles(_build_intra_chunk_tiles(blocks), nodes, config)
    )
    split_blocks = blocks.filter(col("n_chunks") > 1)
    if not split_blocks.isEmpty():
        tiles = _build_cross_chunk_tiles(
            materialise(with_roots(split_blocks, roots), size_of=split_blocks),
            chunk_shingles,
        )
        roots = find_connected_components(
            roots.unionByName(_search_tiles(tiles, nodes, config))
        )

    members = members.join(
        nodes.select("fingerprint", "node", "n_shingles"), "fingerprint"
    )
    labelled_docs = with_component_ids(members.drop("n_bytes"), roots, "doc_id")
    doc_id_if_blank = when(col("n_shingles") == 0, col("doc_id"))
    return labelled_docs.withColumn(
        "component_id", doc_id_if_blank.otherwise(col("component_id"))
    )


def _build_nodes(
    texts: DataFrame, config: SimilarityConfig, key_space: KeySpace
) -> DataFrame:
    """Return one node per distinct text, with a null text for nodes that cannot have a match."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_deduplicate_texts, batches)

    def compute_local_frequencies(group_key: tuple, shard: pa.Table) -> pa.Table:
        shingles, _ = config.shingle_sets(_deduplicate_texts(shard)["text"])
        keys_and_counts = np.unique(key_space.keys(shingles), return_counts=True)
        return pa.table(key_space.parcels(group_key[0].as_py(), *keys_and_counts))

    def compute_global_frequencies(messages: pa.Table) -> pa.Table:
        _, counts, inverse = key_space.totals(messages)
        return key_space.replies(messages, counts.astype(np.float32)[inverse])

    def build_shard_nodes(
        group_key: tuple, shard: pa.Table, responses: pa.Table
    ) -> pa.Table:
        shard = _deduplicate_texts(shard)
        shingles, offsets = config.shingle_sets(shard["text"])
        keys = key_space.keys(shingles)
        frequencies = unpack_responses(responses, np.float32)[
            np.unique(keys, return_inverse=True)[1]
        ]
        prefixes, n_core = _compute_prefixes(keys, frequencies, offsets, config)
        columns = {
            "node": (group_key[0].as_py() << 32) + np.arange(len(shard)),
            "fingerprint": shard["fingerprint"],
            "n_shingles": np.diff(offsets),
            "prefix": prefixes,
            "n_core": n_core,
            "text": pc.if_else(
                pc.greater(prefixes.value_lengths(), 0), shard["text"], None
            ),
        }
        return pa.table(columns)

    shards = (
        texts.mapInArrow(deduplicate_batches, texts.schema)
        .withColumn("shard", pmod(xxhash64("fingerprint"), lit(key_space.n_buckets)))
        .groupBy("shard")
    )
    messages = shards.applyInArrow(compute_local_frequencies, MESSAGE_SCHEMA)
    responses = messages.groupBy("bucket").applyInArrow(
        compute_global_frequencies, RESPONSE_SCHEMA
    )
    return shards.cogroup(responses.groupBy("sender")).applyInArrow(
        build_shard_nodes, _NODE_SCHEMA
    )


def _deduplicate_texts(texts: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    unique_fingerprints = pc.unique(texts["fingerprint"]).sort()
    return texts.take(pc.index_in(unique_fingerprints, value_set=texts["fingerprint"]))


def _compute_prefixes(
    keys: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    config: SimilarityConfig,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each set's prefix, excluding shingles unique to that set, and its *core* length.

    The core is the start of the prefix; any match of equal or greater size shares a core shingle.
    Key collisions only make blocks larger, as the search distinguishes the colliding shingles.
    """
    sizes = np.diff(offsets)
    n_shared = segment_sums(frequencies > 1, offsets)
    lengths = np.clip(n_shared - config.least_overlap(sizes) + 1, 0, n_shared)
    prefixes = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(lengths):
        row_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = keys[row_slice][
            np.lexsort((keys[row_slice], frequencies[row_slice]))
        ]
        prefixes.append(rarest_first[-n_shared[row] :][: lengths[row]])
    prefix_array = pa.ListArray.from_arrays(
        sizes_to_offsets(lengths), np.concatenate(prefixes).view(np.int64)
    )
    return prefix_array, n_shared - config.required_overlap(sizes, sizes) + 1


def _build_blocks(nodes: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign nodes to blocks and compute each block's chunk and member counts."""
    weight = (col("n_shingles") + _NODE_OVERHEAD).alias("weight")
    postings = nodes.select(
        "node", weight, "n_core", posexplode("prefix").alias("place", "shingle")
    ).withColumn("in_core", col("place") < col("n_core"))
    can_link = ((count("*") > 1) & bool_or("in_core")).alias("can_link")
    shingle_blocks = postings.groupBy("shingle").agg(
        F.min("node").alias("block"), can_link
    )
    members = (
        postings.join(
            materialise(shingle_blocks.filter("can_link"), size_of=nodes), "shingle"
        )
        .groupBy("block", "node", "weight")
        .agg(bool_or("in_core").alias("in_core"))
    )
    n_chunks = ceil(F.sum("weight") / chunk_shingles).alias("n_chunks")
    n_members = count("*").alias("n_members")
    return with_group_aggregates(
        materialise(members, size_of=nodes), ["block"], n_chunks, n_members
    )


def _build_intra_chunk_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles that self-join each chunk's nodes together with the block's bridge nodes."""
    is_bridge = pmod(xxhash64("block", "node"), col("n_members")) < _N_BRIDGE_NODES
    chunks = when(is_bridge, _all_partition_ids("n_chunks")).otherwise(
        _hashed_partition_ids("n_chunks")
    )
    return blocks.select(
        "block",
        "node",
        col("node").alias("root"),
        lit(True).alias("listed"),
        lit(True).alias("asks"),
        chunks.alias("chunks"),
        array(lit(0)).alias("parties"),
    )


def _build_cross_chunk_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build tiles that pair each partition of a block's query nodes with every chunk of the block.

    Any missing edge has an endpoint outside the block's largest component, and an endpoint assigned
    to the block by a core shingle. Querying with either set of nodes finds all such edges, so the
    set with the lower total weight is used.
    """
    core_weight = F.sum(when(col("in_core"), col("weight")).otherwise(0))
    components = members.groupBy("block", "root").agg(
        F.sum("weight").alias("weight"), core_weight.alias("core_weight")
    )
    disconnected_blocks = components.groupBy("block").agg(
        max_by("root", "weight").alias("main_root"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
        F.sum("core_weight").alias("core_weight"),
    )
    disconnected_blocks = materialise(
        disconnected_blocks.filter(col("stray_weight") > 0), size_of=members
    )
    members = members.join(disconnected_blocks, "block").withColumn(
        "n_parties", ceil(least("stray_weight", "core_weight") / chunk_shingles)
    )
    is_core_query = when(col("core_weight") < col("stray_weight"), col("in_core"))
    query_nodes = members.filter(
        is_core_query.otherwise(col("root") != col("main_root"))
    )

    def assign_tiles(
        df: DataFrame, is_query: bool, chunks: Column, query_partitions: Column
    ) -> DataFrame:
        role_cols = lit(not is_query).alias("listed"), lit(is_query).alias("asks")
        tile_cols = chunks.alias("chunks"), query_partitions.alias("parties")
        return df.select("block", "node", "root", *role_cols, *tile_cols)

    indexed = assign_tiles(
        members,
        False,
        _hashed_partition_ids("n_chunks"),
        _all_partition_ids("n_parties"),
    )
    return indexed.unionByName(
        assign_tiles(
            query_nodes,
            True,
            _all_partition_ids("n_chunks"),
            _hashed_partition_ids("n_parties"),
        )
    )


def _all_partition_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hashed_partition_ids(count_col: str) -> Column:
    return array(pmod(xxhash64("node"), col(count_col)))


def _search_tiles(
    tiles: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, root) edges that connect the similar nodes within each tile."""
    # Force a sort-merge join: near duplicates compress so well that Spark would underestimate
    # their size from the files and broadcast them.
    texts = nodes.select("node", "text").dropna().hint("merge")
    return (
        tiles.join(texts, "node")
        .withColumn("chunk", explode("chunks"))
        .withColumn("party", explode("parties"))
        .drop("chunks", "parties")
        .groupBy("block", "chunk", "party")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, config), "node long, root long"
        )
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    shingles, offsets = config.shingle_sets(tile["text"])
    _, tokens, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[tokens] > 1
    sizes = np.diff(offsets)
    n_shared = segment_sums(is_shared, offsets)

    # Each query searches only earlier records. Sorting those with the fewest unique shingles
    # first lets it find its component early.
    row_order = np.lexsort((sizes - n_shared, tile["asks"].to_numpy()))
    index = InvertedIndex(
        tokens[is_shared],
        np.argsort(row_order)[offsets_to_segment_ids(offsets)[is_shared]],
        len(row_order),
    )
    roots, is_indexed, is_query = (
        tile[name].to_numpy()[row_order] for name in ("root", "listed", "asks")
    )
    sizes = sizes[row_order]
    n_shared = n_shared[row_order]
    components = roots.copy()

    for query in np.flatnonzero(is_query):
        query_slice = slice(offsets[row_order[query]], offsets[row_order[query] + 1])
        min_overlap = config.required_overlap(sizes[query], sizes)
        is_candidate = is_indexed & (
            np.minimum(n_shared, n_shared[query]) >= min_overlap
        )
        is_candidate[query:] = False
        while len(
            candidates := np.flatnonzero(
                is_candidate & (components != components[query])
            )
        ):
            match = next(
                index.search(
                    tokens[query_slice][is_shared[query_slice]], candidates, min_overlap
                ),
                None,
            )
            if match is None:
                break
            low, high = sorted((components[query], components[match]))
            components[components == high] = low
            is_candidate[:match] = False
    root_changed = components != roots
    return pa.table({"node": roots[root_changed], "root": components[root_changed]})


def _compute_degrees(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Count each node's matches in this tile. A pair counts only in its lowest shared block."""
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    chunks = tile["chunk"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_blocks = [
        {other for other in node_blocks if other < block}
        for node_blocks in tile["blocks"].to_pylist()
    ]
    shingles, offsets = config.shingle_sets(tile["text"])
    sizes = np.diff(offsets)
    tokens = np.unique(shingles, return_inverse=True)[1]
    index = InvertedIndex(tokens, offsets_to_segment_ids(offsets), len(tile))

    n_links = np.zeros(len(tile), np.int64)
    for query, query_tokens in enumerate(np.split(tokens, offsets[1:-1])):
        min_overlap = config.required_overlap(sizes[query], sizes)
        in_tile = (chunks == chunks[query]) == (low == high)
        candidates = np.flatnonzero(
            (in_tile & (np.minimum(sizes, sizes[query]) >= min_overlap))[:query]
        )
        for match in (
            index.search(query_tokens, candidates, min_overlap)
            if len(candidates)
            else ()
        ):
            if earlier_blocks[query].isdisjoint(earlier_blocks[match]):
                n_links[[query, match]] += copies[[match, query]]
    return pa.table({"node": tile["node"], "n_links": n_links}).filter(n_links > 0)
