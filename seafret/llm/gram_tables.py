"""Build bucketed n-gram count tables from a corpus and look up the n-grams of any text in them.

A text is tokenised into its words, with A-Z lower-cased, followed by one end token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seafret.llm.parcels import (
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    KeySpace,
    unpack_responses,
    unpack,
)
from seafret.llm.tables import materialise
from seafret.llm.words import (
    Words,
    hash_ngrams,
    split_batches_by_bytes,
    iter_slices_by_bytes,
    mix64,
)

_END_TOKEN = 0xD6E8FEB86659FD93
_BUCKET_SCHEMA = "bucket long, content binary, n_tokens long, n_types long"

# Takes the values of the n-grams ending at each token (one row per order) and the text offsets.
SummaryFn = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class BucketCodec:
    """Bucket storage format: ``write`` serialises keys and counts, ``read`` looks up values."""

    key_type: type
    value_type: type
    write: Callable[[np.ndarray, np.ndarray], bytes]
    read: Callable[[bytes, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GramTable:
    """The counts of all n-grams up to ``order`` tokens, stored as one row per bucket."""

    buckets: DataFrame
    space: KeySpace
    encoding: BucketCodec
    order: int
    n_texts: int
    n_tokens: int
    n_types: int
    n_bytes: int

    @classmethod
    def count(cls, docs: DataFrame, order: int, codec: BucketCodec) -> "GramTable":
        """Count n-grams in the ``text`` column. The table is unpruned and grows with the corpus."""
        n_texts, text_bytes = docs.agg(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        key_space = KeySpace.for_corpus(text_bytes, codec.key_type)

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                for n, keys in enumerate(
                    _compute_ngram_keys(batch["text"], order, key_space)[0], 1
                ):
                    yield key_space.parcels(n, *np.unique(keys, return_counts=True))

        def build_bucket(messages: pa.Table) -> pa.Table:
            keys, counts, _ = key_space.totals(messages)
            _, token_counts, _ = key_space.totals(
                messages.filter(pc.field("sender") == 1)
            )
            row = {
                "bucket": messages["bucket"][0].as_py(),
                "content": codec.write(keys, counts),
                "n_tokens": int(token_counts.sum()),
                "n_types": len(token_counts),
            }
            return pa.Table.from_pylist([row])

        messages = docs.select("text").mapInArrow(
            compute_partial_counts, MESSAGE_SCHEMA
        )
        buckets = materialise(
            messages.groupBy("bucket").applyInArrow(build_bucket, _BUCKET_SCHEMA)
        )
        totals = buckets.agg(
            F.sum("n_tokens"), F.sum("n_types"), F.sum(length("content"))
        )
        return cls(buckets, key_space, codec, order, n_texts, *totals.fillna(0).first())


@dataclass(frozen=True)
class NgramLookup:
    """A lookup in ``table``; ``summary`` aggregates each text's values into the ``ddl`` columns."""

    table: GramTable
    summary: SummaryFn
    ddl: str


def look_up_by_broadcast(docs: DataFrame, lookup: NgramLookup) -> DataFrame:
    """Add the columns of ``lookup`` to ``docs`` by broadcasting the n-gram table.

    The caller must check that the table's ``n_bytes`` is small enough to broadcast.
    """
    table, summary_fn = lookup.table, lookup.summary
    key_space = table.space
    codec = table.encoding
    order = table.order
    contents = {
        row.bucket: bytes(row.content) for row in table.buckets.toLocalIterator()
    }
    broadcast_contents = docs.sparkSession.sparkContext.broadcast(contents)

    def summarise(texts: pa.Array) -> pa.StructArray:
        keys, offsets = _compute_ngram_keys(texts, order, key_space)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        buckets, bucket_starts = np.unique(
            key_space.buckets(unique_keys), return_index=True
        )
        requests = zip(
            buckets.tolist(),
            np.split(unique_keys.astype(key_space.key_type), bucket_starts[1:]),
        )
        values = [
            codec.read(broadcast_contents.value.get(bucket, b""), bucket_keys)
            for bucket, bucket_keys in requests
        ]
        columns = summary_fn(np.concatenate(values)[inverse], offsets)
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(lookup.ddl)
    def summarise_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarise(texts[text_slice]) for text_slice in iter_slices_by_bytes(texts)]
        )

    wrapped_docs = _wrap_rows_in_struct(docs, lookup.ddl)
    return wrapped_docs.withColumn("found", summarise_udf("row.text")).select(
        "row.*", "found.*"
    )


def look_up_by_shuffle(docs: DataFrame, *lookups: NgramLookup) -> DataFrame:
    """Add the columns of ``lookups`` to ``docs`` by shuffling each shard's keys to their buckets.

    Works for tables of any size. All ``lookups`` use the same shards, so texts are shuffled once.
    """
    ddl = ", ".join(lookup.ddl for lookup in lookups)
    wrapped_docs = _wrap_rows_in_struct(docs, ddl)
    lookup_schema = StructType.fromDDL(ddl)
    schema = StructType([*wrapped_docs.schema, *lookup_schema]).toNullable()
    readers = [_make_response_reader(lookup) for lookup in lookups]

    def summarise(shard: pa.Table, responses: pa.Table) -> pa.Table:
        columns = {"row": shard["row"]}
        texts = pc.struct_field(shard["row"], "text")
        for lookup_id, reader in enumerate(readers):
            columns |= reader(
                texts, responses.filter(pc.equal(responses["lookup"], lookup_id))
            )
        return pa.table(columns).cast(to_arrow_schema(schema))

    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    n_shards = KeySpace.for_corpus(text_bytes, np.uint64).n_buckets
    shard_id = pmod(xxhash64("row.doc_id", "row.text"), lit(n_shards))
    shards = wrapped_docs.withColumn("shard", shard_id).groupBy("shard")
    responses = (
        _fetch_shard_values(shards, lookup.table).withColumn("lookup", lit(lookup_id))
        for lookup_id, lookup in enumerate(lookups)
    )
    responses_by_shard = reduce(DataFrame.union, responses).groupBy("sender")
    return (
        shards.cogroup(responses_by_shard)
        .applyInArrow(summarise, schema)
        .select("row.*", *lookup_schema.names)
    )


def _fetch_shard_values(shards: GroupedData, table: GramTable) -> DataFrame:
    """Fetch the values of each shard's distinct n-grams from the buckets of ``table``."""
    key_space = table.space
    codec = table.encoding
    order = table.order

    def build_requests(group_key: tuple, shard: pa.Table) -> pa.Table:
        keys, _ = _compute_ngram_keys(
            pc.struct_field(shard["row"], "text"), order, key_space
        )
        unique_keys, _ = np.unique(keys, return_counts=True)
        return pa.table(key_space.parcels(group_key[0].as_py(), unique_keys))

    def build_responses(requests: pa.Table, bucket: pa.Table) -> pa.Table:
        content = b"".join(bucket["content"].to_pylist())
        values = codec.read(content, unpack(requests["keys"], key_space.key_type))
        return key_space.replies(requests, values)

    return (
        shards.applyInArrow(build_requests, MESSAGE_SCHEMA)
        .groupBy("bucket")
        .cogroup(table.buckets.groupBy("bucket"))
        .applyInArrow(build_responses, RESPONSE_SCHEMA)
    )


def _make_response_reader(
    lookup: NgramLookup,
) -> Callable[[pa.Array, pa.Table], dict[str, np.ndarray]]:
    """Return an executor-side function mapping a shard's texts and responses to lookup columns."""
    key_space = lookup.table.space
    order = lookup.table.order
    summary_fn = lookup.summary
    value_type = lookup.table.encoding.value_type

    def read_responses(texts: pa.Array, responses: pa.Table) -> dict[str, np.ndarray]:
        keys, offsets = _compute_ngram_keys(texts, order, key_space)
        _, inverse = np.unique(keys, return_inverse=True)
        return summary_fn(unpack_responses(responses, value_type)[inverse], offsets)

    return read_responses


def _wrap_rows_in_struct(docs: DataFrame, ddl: str) -> DataFrame:
    return docs.drop(*StructType.fromDDL(ddl).names).select(struct("*").alias("row"))


def _compute_ngram_keys(
    texts: pa.Array, order: int, key_space: KeySpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per order) and text offsets."""
    words = Words.of(texts, lower=True)
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
    offsets = words.offsets + np.arange(len(words.offsets))
    hashes_by_order = (
        hash_ngrams(tokens, offsets, n) + np.uint64(n) for n in range(1, order + 1)
    )
    return (
        np.array([key_space.keys(mix64(hashes)) for hashes in hashes_by_order]),
        offsets,
    )
