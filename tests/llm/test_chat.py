from collections import defaultdict
from itertools import batched, chain, pairwise

import pytest

from siltbed.llm import jobs
from siltbed.llm.chat import rotate_perspectives, with_token_masks
from siltbed.llm.tokens import Encoder, tokenizer_path
from tests.llm.support import (
    frame,
    reference_token_ids,
    sample_rows,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force_samples(rows: list[tuple], turns_per_sample: int) -> list[tuple]:
    dialogues, samples = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            speaker = (role or "").strip(" ") or "unknown"
            dialogues[conv_id].append((turn is None, turn or 0, speaker, text or ""))
    for conv_id, turns in dialogues.items():
        for assistant in {speaker for *_, speaker, _ in turns} - {"system"}:
            chunks = list(batched(sorted(turns), turns_per_sample))
            for chunk_index, chunk in enumerate(chunks):
                context = [
                    turn
                    for prior_index in range(chunk_index)
                    for turn in chunks[prior_index]
                    if prior_index == chunk_index - 1 or turn[2] == "system"
                ]
                sample_turns = [*context, *chunk]
                text = ""
                spans = []
                for turn_index, (*_, speaker, content) in enumerate(sample_turns):
                    roles = {assistant: "assistant", "system": "system"}
                    text += (
                        f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n"
                    )
                    start = len(text)
                    text = f"{text}{content}<|im_end|>\n"
                    spans += [(start, len(text) - 1)] * (
                        speaker == assistant and turn_index >= len(context)
                    )
                samples.append(
                    (conv_id, chunk_index, assistant, len(sample_turns), text, spans)
                )
    return sorted(samples)


def with_plain_masks(sample: tuple) -> tuple:
    *_, text, spans = sample
    input_ids, loss_mask = [], []
    for start, end in pairwise([0, *chain(*spans), len(text)]):
        span_token_ids = reference_token_ids(jobs.PACKING_TOKENIZER, text[start:end])[
            :-1
        ]
        input_ids += span_token_ids
        loss_mask += [(start, end) in spans] * len(span_token_ids)
    return *sample, input_ids, loss_mask


@pytest.fixture
def encoder() -> Encoder:
    return Encoder(tokenizer_path(jobs.PACKING_TOKENIZER), jobs.EOS_TOKEN_ID)


def test_each_participant_is_the_assistant_once(spark):
    # The chat turns are synthetic test data.
    messages = [
        ("system", "Be kind."),
        ("Ann Lee", "Hi 🙂"),
        ("bo", "Hello"),
        ("cy", "Hey"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("bo", "Bye")])
    ]
    samples = {
        row.speaker: row
        for row in rotate_perspectives(frame(spark, rows, TURN_SCHEMA)).collect()
    }
    assert samples.keys() == {"Ann Lee", "bo", "cy"}
    assert samples["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    target_texts = [
        samples["bo"].text[start:end] for start, end in samples["bo"].loss_spans
    ]
    assert target_texts == ["Hello<|im_end|>", "Bye<|im_end|>"]


def test_each_reply_in_long_dialogue_has_one_loss_span_with_context(spark):
    # The chat turns are synthetic test data.
    roles = ["system" if n in (0, 101) else ("bo", "ann")[n % 2] for n in range(800)]
    rows = [(1, n, role, f"[{n}]") for n, role in enumerate(roles)]
    samples_df = rotate_perspectives(frame(spark, rows, TURN_SCHEMA)).where(
        "speaker = 'bo'"
    )
    target_turns = []
    for sample in sorted(samples_df.collect()):
        assert sample.text.startswith("<|im_start|>system\n[0]<|im_end|>")
        for start, end in sample.loss_spans:
            n = int(sample.text[start:end].removesuffix("<|im_end|>").strip("[]"))
            context_turns = [
                m for m in range(n) if m >= n - 256 or roles[m] == "system"
            ]
            assert all(f"[{m}]" in sample.text[:start] for m in context_turns)
            target_turns.append(n)
    assert target_turns == list(range(2, 800, 2))


@pytest.mark.parametrize("turns_per_sample", [7, 256])
def test_edge_case_and_long_dialogues_match_brute_force(spark, turns_per_sample):
    # The chat turns are synthetic test data.
    rows = [(1, n // 2 * 10**12, "abc"[n * n % 3], f"turn {n}") for n in range(60)]
    rows += [
        (1, None, "late", "last"),
        *[(1, 5, "a", "again")] * 20,
        (None, 0, "a", "lost"),
    ]
    rows += [(2, 0, None, None), (2, 0, " ", ""), (2, None, "b", "é" * 300_000)]
    rows += [(2, 1, "b", "twice"), (2, 1, "b", "twice"), (3, 0, "system", "alone")]
    turns_df = with_conflicting_columns(
        frame(spark, rows, TURN_SCHEMA), "speaker", "part", "count"
    )
    samples_df = rotate_perspectives(turns_df, turns_per_sample=turns_per_sample)
    assert sorted(samples_df.collect()) == brute_force_samples(rows, turns_per_sample)


def test_build_chat_samples_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    expected = list(map(with_plain_masks, brute_force_samples(rows, 256)))
    assert sorted(jobs.build_chat_samples(spark, sample_dir).collect()) == expected


def test_adds_token_masks_to_edge_case_samples(spark, encoder):
    # The chat turns and the invalid UTF-8 byte that replaces "#" are synthetic test data.
    rows = [(1, 0, "a", None), (1, 1, "b", "\n🙂 #"), (1, 2, "b", "so long " * 40_000)]
    invalid_utf8_expr = "replace(text, '#', CAST(X'FF' AS STRING)) AS text"
    turns_df = frame(spark, rows, TURN_SCHEMA).selectExpr(
        "conv_id", "turn", "role", invalid_utf8_expr
    )
    samples_df = with_conflicting_columns(
        rotate_perspectives(turns_df, turns_per_sample=2), "loss_mask"
    )
    masked_df = with_token_masks(samples_df, encoder)

    sanitized_rows = [
        (*row, text and text.replace("#", "\ufffd")) for *row, text in rows
    ]
    expected = list(map(with_plain_masks, brute_force_samples(sanitized_rows, 2)))
    assert masked_df.columns[-3:] == ["odd.name", "input_ids", "loss_mask"]
    assert sorted(masked_df.drop("odd.name").collect()) == expected


def test_empty_input_returns_no_samples(spark, encoder):
    assert (
        with_token_masks(
            rotate_perspectives(frame(spark, [], TURN_SCHEMA)), encoder
        ).collect()
        == []
    )
