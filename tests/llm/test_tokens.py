"""Tests for tokenization, the wavelet matrix, and the token shards built on both."""

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from siltbed.llm import jobs, tokens
from siltbed.llm.token_shards import TokenShards
from siltbed.llm.tokens import Encoder, tokenizer_path
from siltbed.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    as_bytes,
    frame,
    random_words,
    reference_token_ids,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'-+\0\x1c\x85\xa0 \u3000\u0301",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "A",
    "é",
]
TEXT_FRAGMENTS += ["Σ", "İ", "12", "北", "🙂", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [jobs.SHARD_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    encoder = Encoder(tokenizer_path(name), jobs.EOS_TOKEN_ID)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text) for text in texts
        ]

    assert_matches_reference()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    texts = ["One, two.\nThree", ""]
    assert encode_texts(Encoder(path, 2), texts) == [
        [*tokenizer.encode(text).ids, 2] for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "limit"),
    [(0, 1), (1, 1), (512, 2), (1025, 256), (3000, 49_408), (700, 2**32)],
)
def test_wavelet_matrix_access_rank_and_select_match_numpy(length, limit):
    rng = np.random.default_rng(length)
    values = rng.integers(0, limit, 40, dtype=np.uint32)[rng.zipf(1.5, length) % 40]
    matrix = WaveletMatrix.of(values)
    positions = np.arange(length + 1)
    assert (
        matrix.to_array().tolist()
        == matrix.access(positions[:-1]).tolist()
        == values.tolist()
    )
    for value in {*values.tolist(), 0, 77, -1, 2**40}:
        occurrences = np.flatnonzero(values == value)
        ranks = matrix.rank(np.full(length + 1, value), positions)
        assert ranks.tolist() == np.searchsorted(occurrences, positions).tolist()
        assert (
            matrix.select(value, np.arange(len(occurrences))).tolist()
            == occurrences.tolist()
        )


@pytest.fixture
def encoder() -> Encoder:
    return Encoder(tokenizer_path(jobs.SHARD_TOKENIZER), jobs.EOS_TOKEN_ID)


def test_shards_round_trip_and_support_token_counts_and_lookups(
    spark, encoder, tmp_path
):
    rows = [(n * 37 % 101 - 50, " ".join(random_words(n, n))) for n in range(90)]
    rows += [
        (60, None),
        (61, ""),
        (62, "b"),
        (62, "a"),
        (62, "a"),
        (63, "long text " * 40_000),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*rows, (None, "no id")]), "id", "start", "file"
    )
    TokenShards.write(docs_df, str(tmp_path), encoder, shard_tokens=500)
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "shard_lost.wavelet").write_bytes(b"cut off")
    shards = TokenShards(spark, str(tmp_path))

    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or ""))
    tokenized_docs = [
        (doc_id, reference_token_ids(jobs.SHARD_TOKENIZER, text))
        for doc_id, text in sorted_rows
    ]
    starts = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(tokenized_docs, starts)
    ]
    assert sorted(shards.documents().collect()) == expected
    assert shards.manifest.count() > 10

    corpus = [
        (token, doc_id, offset)
        for doc_id, ids in tokenized_docs
        for offset, token in enumerate(ids)
    ]
    positions = [0, 499, 500, 7777, len(corpus) - 1]
    tokens_df = shards.tokens_at([*positions, -1, len(corpus)])
    assert sorted(tokens_df.collect()) == [(pos, corpus[pos][0]) for pos in positions]
    target_token = corpus[7777][0]
    occurrences = [
        (pos, *location)
        for pos, (token, *location) in enumerate(corpus)
        if token == target_token
    ]
    assert sorted(shards.occurrences(target_token).collect()) == occurrences
    counts = dict(shards.counts([target_token, jobs.EOS_TOKEN_ID, 10**6]).collect())
    assert counts == {
        target_token: len(occurrences),
        jobs.EOS_TOKEN_ID: len(rows),
        10**6: 0,
    }


def test_empty_corpus_yields_no_shards(spark, encoder, tmp_path):
    assert (
        TokenShards.write(frame(spark, []), str(tmp_path), encoder)
        .documents()
        .collect()
        == []
    )


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(sample_dir, "documents", "doc_id", "text")):
        ids = reference_token_ids(jobs.SHARD_TOKENIZER, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert collect_tuples(jobs.build_token_shards(spark, sample_dir)) == sorted(
        expected, key=repr
    )
