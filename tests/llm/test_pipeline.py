from collections import Counter
from functools import reduce

import pytest

import corpus_pipeline
from siltbed.llm import jobs
from tests.llm.support import (
    frame,
    random_words,
    reference_token_ids,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def make_prose(seed: int, n_words: int = 60) -> str:
    return " the ".join(random_words(seed, n_words))


def make_spam(seed: int) -> str:
    # Synthetic spam for testing.
    return "$$$ ".join(random_words(seed, 60))


PASSAGE = make_prose(1000, 30)
QUESTION = make_prose(1001, 12)
TEXTS = {n: make_prose(n) if n % 2 else make_spam(n) for n in range(40)} | {
    100: make_prose(1),
    101: make_prose(1) + " and more",
    102: f"{make_prose(102)}<{PASSAGE}>",
    103: f"{make_prose(103)}[{PASSAGE}]",
    104: f"{make_prose(104)} {QUESTION} {make_prose(105)}",
    106: make_prose(106, 20_000),
    110: None,
    111: "",
    None: make_prose(109),
}


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    rows = [
        (doc_id, text, None, "made up", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows + rows[3:4], CORPUS_SCHEMA), "score", "id", "repeats", "row"
    )
    labels = [(n, n % 2) for n in range(40)] + [(110, 1), (111, 1)]
    tables = {
        "documents": docs_df,
        "labels": frame(spark, labels, "doc_id BIGINT, quality INT"),
        "benchmark": frame(spark, [(1, QUESTION)], "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_stage_outputs_propagate_to_packed_sequences(spark, corpus_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = docs
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()

    assert len({tuple(df.dtypes) for df in stage_inputs.values()}) == 1
    ids_by_stage = [
        {row.doc_id for row in df.collect()} for df in stage_inputs.values()
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(0, 40, 2)), {100, 101}, set(), {104}]

    final_rows = stage_inputs["packing"].collect()
    expected_texts = TEXTS | {103: f"{make_prose(103)}[]"}
    assert all(
        row.text == expected_texts[row.doc_id] and row.score == "mine"
        for row in final_rows
    )
    assert all(
        row.n_chars == len(row.text) for row in final_rows if row.text is not None
    )
    n_tokens = Counter()
    for row in final_rows:
        n_tokens[row.doc_id] += len(
            reference_token_ids(jobs.PACKING_TOKENIZER, row.text)
        )
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * jobs.SEQUENCE_LENGTH
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths, strict=True):
            n_tokens[doc_id] -= length
    assert not any(n_tokens.values())


def test_all_stages_handle_empty_input(spark, corpus_dir):
    def apply_stage(docs_df, stage):
        return stage[1](spark, docs_df, corpus_dir)

    assert (
        reduce(
            apply_stage, corpus_pipeline.STAGES, frame(spark, [], CORPUS_SCHEMA)
        ).collect()
        == []
    )
