import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linebook.llm import queries, token_ids
from linebook.llm.differencing import differencing_partition, pack_into_windows
from linebook.llm.packing import (
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import assert_rows_equal, read_dataset_rows, collect_tuples

BPE_TOKENIZER_FILE = "word_bpe_49k.json"


def load(filename: str = BPE_TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(filename).removeprefix("file:"))


def assert_gapless(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[BPE_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = load(request.param)
    return tokenizer, token_ids.Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*"aΣ'sİ \ń \x1c1.", "<|endoftext|>"])).map("".join)
    )
)
def test_token_ids_match_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    tokenizer, encoder = encoders
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 50)
    for text in (generate_prose(seed, 40) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 50])
def test_differencing_loads_match_reference_karmarkar_karp(windows):
    lengths = np.random.default_rng(windows).integers(1, 10**9, 40)
    partitions = [[length] + [0] * (windows - 1) for length in lengths.tolist()]
    while len(partitions) > 1:
        *partitions, first, second = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    assert sorted(
        np.bincount(differencing_partition(lengths, windows), lengths, windows)
    ) == sorted(partitions[0])


@given(st.lists(st.integers(1, 10), max_size=60))
def test_windows_are_non_empty_and_within_capacity(lengths):
    loads = np.bincount(pack_into_windows(np.array(lengths, int), 10), lengths)
    assert all(0 < load <= 10 for load in loads)


def test_window_count_increases_when_lower_bound_is_infeasible():
    assert np.bincount(pack_into_windows(np.full(5, 4), 10)).max() == 2


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = edge_case_rows() + [(9, generate_prose(9, 300))] * 40
    tokenizer = load()
    docs = with_clashing_columns(documents(spark, rows))
    packed = pack_documents(
        docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE), 1, 256, pool_bytes=9_000
    )
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert assert_gapless(pieces, 256) == len(sequences)

    restored = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        restored.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids.tolist(), piece.start)
        )
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert restored == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_short_documents_can_be_packed_unsplit_regardless_of_partitioning(spark):
    docs = documents(
        spark, [(seed, generate_prose(seed, seed % 40)) for seed in range(200)]
    )
    pieces = collect_tuples(
        pack_documents(
            docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE), 1, 256, piece_tokens=256
        )
    )
    assert len(pieces) == 200
    assert_rows_equal(
        pack_documents(
            docs.repartition(7),
            resolve_tokenizer_path(BPE_TOKENIZER_FILE),
            1,
            256,
            piece_tokens=256,
        ),
        pieces,
    )
    assert_rows_equal(
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BPE_TOKENIZER_FILE), 1
        ),
        [],
    )


def test_query_packs_sample_with_under_one_percent_padding(spark, samples):
    data_dir = str(samples / "sf0.01")
    tokenizer = load()
    rows = read_dataset_rows(data_dir, "documents")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    ids = {
        row["doc_id"]: np.array([*encoding.ids, 1], "<u4")
        for row, encoding in zip(rows, encodings)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert sum(packed_counts.values()) > 0.99 * 2048 * assert_gapless(pieces, 2048)
