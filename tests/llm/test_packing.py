"""Tests for tokenising, splitting and packing, using round trips and a reference best-fit."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from seafret.llm import tokens
from seafret.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from seafret.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    tricky_texts = ["it 's é ́e ΟΔΟΣ 12ab", "a<|endoftext|>b <|startoftext|>"]
    for texts in [
        EDGE_CASE_TEXTS,
        [None],
        tricky_texts,
        *([generate_text(rng, 300), generate_text(rng, 9)] for _ in range(8)),
    ]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("n_open", [1, 3, 50])
def test_bitset_bin_selection_and_eviction_match_linear_search(n_open):
    rng, packer, loads, open_loads = (
        random.Random(n_open),
        BestFitPacker(40, n_open),
        Counter(),
        [],
    )
    for size in (rng.randint(1, 40) for _ in range(2000)):
        load = max((load for load in open_loads if load + size <= 40), default=0)
        if load or len(open_loads) == n_open:
            open_loads.remove(load or max(open_loads))
        open_loads += [load + size] if load + size < 40 else []
        bin_id, offset = packer.place(size)
        assert offset == load == loads[bin_id]
        loads[bin_id] += size


def test_packing_round_trips_documents_with_high_utilisation(spark):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(400)]
    texts += ["a " * n for n in (126, 127, 128)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id"), (0, texts[0])]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").withColumn(
        "length", lit("x")
    )
    pieces = tokens.tokenize_and_split(docs, tokenizer_file(), end_id=1, max_tokens=128)
    packed_df = pack_pieces(
        pieces.withColumn("offset", lit("x")), 128, n_open=64, lane_pieces=400
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual, expected = Counter(), Counter()
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 128, start, tuple(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        )
    lengths = list(map(len, sequences.values()))
    assert actual == expected
    assert max(lengths) <= 128 and sum(lengths) > 0.95 * 128 * len(lengths)


def test_packing_ignores_input_partitioning_and_avoids_skew_from_duplicates(spark):
    rng = random.Random(8)
    rows = [(n, rng.randint(1, 40)) for n in range(600)] + [(None, 7)] * 300
    pieces = create_local_dataframe(spark, rows, "doc_id long, length long")
    coalesced_rows, repartitioned_rows = (
        Counter(pack_pieces(df, 40, n_open=16, lane_pieces=300).collect())
        for df in (pieces.coalesce(1), pieces.repartition(5))
    )
    assert coalesced_rows == repartitioned_rows and coalesced_rows.total() == len(rows)
    duplicates_by_bucket = Counter(
        row.sequence_id >> 32 for row in coalesced_rows if row.doc_id is None
    )
    assert max(duplicates_by_bucket.values()) < 130


def test_rejects_pieces_with_out_of_range_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(spark, [(9,), (-1,), (None,), (8,)], "length long"),
            8,
        )


def test_null_and_zero_length_pieces_are_kept_unassigned(spark):
    packed_df = pack_pieces(
        create_local_dataframe(spark, [(5,), (None,), (0,), (3,)], "length long"), 8
    )
    assert Counter(map(tuple, packed_df.collect())) == Counter(
        [(5, 0, 0), (3, 0, 5), (None, None, None), (0, None, None)]
    )
