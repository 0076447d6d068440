import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltbed.llm import jobs, packing
from siltbed.llm.cutting_stock import plan_bins, round_to_bins, solve_lp_relaxation
from siltbed.llm.packing import assemble_sequences, split_documents, pack_pieces
from siltbed.llm.tokens import Encoder, tokenizer_path
from tests.llm.support import (
    as_bytes,
    frame,
    random_words,
    reference_token_ids,
    sample_rows,
    with_conflicting_columns,
)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = reference_token_ids(jobs.PACKING_TOKENIZER, text)
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    as_bytes(token_ids[start:end]),
                )
            )
    return pieces


def check_contiguous_sequences(packed_pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.sampled_from([0, 1, 2, 7, 100, 10**11])))
def test_plan_allocates_exactly_one_slot_per_item(demand):
    slot_counts = Counter()
    for configuration, n_bins in plan_bins(demand, 24).items():
        assert 0 < sum(configuration) <= 24 and n_bins > 0
        for length in configuration:
            slot_counts[length] += n_bins
    assert slot_counts == Counter(demand)


def test_lp_plan_uses_fewer_bins_than_greedy_packing():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert round_to_bins({}, demand, 100).total() == 11_000
    assert sum(solve_lp_relaxation(demand, 100).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert plan_bins(demand, 100).total() <= 9090


def test_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        plan_bins({11: 1}, 10)


@pytest.fixture
def encoder() -> Encoder:
    return Encoder(tokenizer_path(jobs.PACKING_TOKENIZER), jobs.EOS_TOKEN_ID)


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_PIECES_PER_LOT", 20)
    rows = [(n, " ".join(random_words(n, n % 17))) for n in range(150)]
    rows += [
        (200, None),
        (None, "no id"),
        (201, "twice"),
        (201, "twice"),
        (202, "a" + " a" * 30),
    ]
    rows += [(203, "very long " * 10_000)]
    pieces_df = split_documents(
        with_conflicting_columns(frame(spark, rows), "length", "id"), encoder, 32
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "row", "lot", "offset"), 32
    )
    packed_pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in packed_pieces) == Counter(
        reference_pieces(rows, 32)
    )
    assert {piece[5:9] for piece in packed_pieces} == {("mine",) * 4}
    expected = {
        sequence_id: (
            [piece.doc_id for piece in pieces],
            b"".join(piece.ids for piece in pieces),
        )
        for sequence_id, pieces in check_contiguous_sequences(packed_pieces, 32).items()
    }
    assert {
        s.sequence_id: (s.doc_ids, s.ids)
        for s in assemble_sequences(packed_df, 32).collect()
    } == expected


def test_empty_input_yields_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            pack_pieces(split_documents(frame(spark, []), encoder, 8), 8), 8
        ).collect()
        == []
    )


def test_job_matches_reference_splits_and_packs_near_optimally(spark, sample_dir):
    expected_pieces = reference_pieces(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    packed_pieces = jobs.pack_training_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces
    )
    min_sequences = ceil(sum(piece.length for piece in packed_pieces) / 1024)
    assert len(check_contiguous_sequences(packed_pieces, 1024)) <= 1.005 * min_sequences
