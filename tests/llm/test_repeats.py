import os
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltbed.llm import bwt, jobs
from siltbed.llm.arrays import flatten_to_bytes
from siltbed.llm.repeats import extract_repeats, remove_repeats
from tests.llm.support import (
    frame,
    random_words,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)


def brute_force_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by indexing every byte window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in encoded:
        for offset in range(len(data) - width + 1) if doc_id is not None else ():
            window = data[offset : offset + width]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    results = []
    for doc_id, data in encoded:
        spans = []
        for offset in range(len(data) - width + 1) if doc_id is not None else ():
            if min_id_by_window[data[offset : offset + width]] < doc_id:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + width))
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((doc_id, spans, bytes(remaining)))
    return sorted(results, key=repr)


def make_edge_case_rows() -> list[tuple]:
    def make_prose(seed: int, n_words: int) -> str:
        return " ".join(random_words(seed, n_words))

    passage = make_prose(1, 40)
    long_text = make_prose(2, 30_000)
    rows = [
        (100 + n, f"{make_prose(n, 9)} {passage[n % 7 :]} {make_prose(-n, 3)}")
        for n in range(10, 70)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, passage),
        (-5, passage[:90]),
    ]
    rows += [
        (6, "ab" * 400),
        (7, "ba" * 300),
        (8, "\0" * 70),
        (9, "\0" * 170),
        (10, long_text),
    ]
    rows += [
        (11, long_text[:90_000] + "!" + long_text[90_000:]),
        (12, make_prose(3, 30) * 3),
    ]
    rows += [
        (13, make_prose(4, 30)),
        (13, make_prose(4, 30)),
        (13, passage),
        (14, make_prose(4, 30)),
    ]
    # Documents 15 and 16 together would match 17 if windows crossed document boundaries.
    return rows + [(15, "x" * 30), (16, "y" * 30), (17, "x" * 30 + "y" * 30)]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("ab\0é", max_size=9), min_size=1, max_size=9),
    st.sampled_from([5, 4096]),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, texts, rows_per_read):
    strings = [text.encode() for text in texts]
    work_dir = tmp_path_factory.mktemp("rounds")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "_ROWS_PER_READ", rows_per_read)
        transform = bwt.build_bwt(*flatten_to_bytes(pa.array(strings)), str(work_dir))
    suffixes = sorted(
        (
            string[offset:],
            string_id,
            string[offset - 1] if offset else bwt.START_SENTINEL,
        )
        for string_id, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in pairwise(suffixes)
    ]
    assert transform.symbols.tolist() == [symbol for *_, symbol in suffixes]
    assert transform.common.tolist() == [0, *lcp_lengths]
    assert not list(work_dir.iterdir())


@pytest.mark.parametrize(
    ("width", "crowded_above"), [(50, 30_000), (50, 20), (5, 500), (130, 40)]
)
def test_spans_match_brute_force(spark, width, crowded_above):
    rows = make_edge_case_rows()
    results = extract_repeats(
        frame(spark, rows), width, crowded_above=crowded_above
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.repeats)), row.kept) for row in results]
    assert sorted(actual, key=repr) == brute_force_repeats(rows, width)


def test_job_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, remaining in brute_force_repeats(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + n_removed,
                n_removed,
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert collect_tuples(jobs.repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared = " ".join(random_words(5, 12))
    rows = [
        (1, f"{shared}é"),
        (2, f"own {shared}è end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows), "repeats", "row", "id", "kept"
    )
    docs_df = docs_df.selectExpr(
        "*", "map(1, array(timestamp_micros(doc_id))) AS times"
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, f"{shared}é"), (2, "own  end"), (4, None), (5, "")]
    deduplicated_df = deduplicated_df.selectExpr(
        "* EXCEPT (times)", "unix_micros(times[1][0])"
    )
    assert collect_tuples(deduplicated_df) == [
        (*row, *["mine"] * 5, row[0]) for row in expected
    ]


def test_empty_input_yields_no_rows(spark):
    assert extract_repeats(frame(spark, [])).collect() == []
