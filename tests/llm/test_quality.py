import zlib

import numpy as np
import pytest

from siltbed.llm import jobs
from siltbed.llm.quality import QualityModel, TrainingConfig
from tests.llm.support import (
    frame,
    random_words,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
SMALL_CONFIG = TrainingConfig(max_examples=30, hash_bits=14, min_steps=300)


def make_prose(seed: int, n_words: int = 60) -> str:
    return " the ".join(random_words(seed, n_words))


def make_spam(seed: int, n_words: int = 60) -> str:
    # Synthetic spam for testing.
    return "$$$ ".join(random_words(seed, n_words))


def test_job_meets_accuracy_target_on_held_out_labels(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = jobs.score_document_quality(spark, sample_dir).collect()
    assert len(scored_rows) == len(sample_rows(sample_dir, "documents", "doc_id"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        class_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9


def test_edge_case_scores_depend_only_on_full_text(spark):
    rows = [(n, make_prose(n) if n % 2 else make_spam(n)) for n in range(60)] + [
        (60, None),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (999, 1),
    ]
    docs_df = frame(spark, rows + rows[:5])
    labels = frame(spark, labels, LABEL_SCHEMA)
    model = QualityModel.fit(
        with_conflicting_columns(docs_df, "quality", "label"), labels, SMALL_CONFIG
    )
    refit_model = QualityModel.fit(
        frame(spark, rows[::-1]), with_conflicting_columns(labels, "text"), SMALL_CONFIG
    )
    assert np.array_equal(model.embeddings, refit_model.embeddings)

    texts = [
        make_prose(100),
        make_prose(100),
        make_spam(101),
        make_prose(102) + make_spam(103, 50_000),
        None,
        "",
        " \n",
    ]
    unseen_df = with_conflicting_columns(frame(spark, enumerate(texts)), "score")
    scores = [row.score for row in sorted(model.score(unseen_df).collect())]
    assert scores[0] == pytest.approx(scores[1]) and scores[0] > 0.5 > max(scores[2:4])
    assert 0 < scores[4] == scores[5] == scores[6] < 1
    expected = [
        (n, text, "mine", "mine") for n, text in enumerate(texts) if scores[n] >= 0.5
    ]
    assert collect_tuples(model.keep_good(unseen_df)) == expected


def test_empty_training_set_yields_neutral_score(spark):
    model = QualityModel.fit(
        frame(spark, []), frame(spark, [], LABEL_SCHEMA), SMALL_CONFIG
    )
    assert model.score(frame(spark, [(1, "any text")])).first().score == 0.5
    assert model.score(frame(spark, [])).collect() == []
