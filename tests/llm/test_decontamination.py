import pytest

from siltbed.llm import decontamination, jobs
from siltbed.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    frame,
    random_words,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"

# The questions are synthetic test data.
TRIP_TEMPLATE = (
    "{0} drives {2} {4} to the market and {1} walks {3} {4} to the same place. "
    "How much farther does {0} travel than {1} if both go there {5} times?"
)
ORIGINAL_ITEM = TRIP_TEMPLATE.format("Alice", "Bob", 12, 3, "miles", "two")
ARITHMETIC_ITEM = (
    "now add 1 and then 2 and then 3 and then 4 and then 5 and then 6 to find the total"
)
NUMERIC_ITEM = " ".join(map(str, range(100, 120)))
SHORT_ITEM = "Name the largest moon of Saturn."


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_ITEM),
        (1, ORIGINAL_ITEM),
        (2, ARITHMETIC_ITEM),
        (3, NUMERIC_ITEM),
        (4, SHORT_ITEM),
        (5, "too short"),
    ]
    return with_conflicting_columns(
        frame(spark, [*items, (6, None), (7, ""), (None, SHORT_ITEM)], ITEM_SCHEMA),
        "doc_id",
    )


def test_detects_only_copies_and_consistent_variants(spark, benchmark):
    filler = " ".join(random_words(0, 60_000))
    docs = {
        1: f"Some words first. {ORIGINAL_ITEM} And some after.",
        2: ORIGINAL_ITEM.upper().replace(" ", "\n "),
        3: TRIP_TEMPLATE.format("Chen", "Dara", "1,250.5", 7, "km", 40),
        4: TRIP_TEMPLATE.format("Chen", "Chen", 9, 7, "km", 4).replace(
            "Chen travel", "Eve travel"
        ),
        5: ORIGINAL_ITEM.replace("Bob walks", "Bob Stone walks"),
        6: f"{filler} {ARITHMETIC_ITEM}",
        7: NUMERIC_ITEM,
        8: " ".join(map(str, range(500, 560))),
        9: SHORT_ITEM.replace("Saturn", "Jupiter"),
        10: "Alice drives 12 miles to the market and then stays at home, which is too short",
        11: None,
        12: "",
        13: ORIGINAL_ITEM.replace(
            "does Alice travel than Bob", "does Bob travel than Alice"
        ),
    }
    rows = [
        *docs.items(),
        (7, NUMERIC_ITEM),
        (7, "another text"),
        (None, ORIGINAL_ITEM),
    ]
    matches_df = find_contamination(
        with_conflicting_columns(frame(spark, rows), "item_id", "words", "at"),
        benchmark,
    )
    assert collect_tuples(matches_df) == [
        (1, 1, 3, 30, 30, 0, 1.0),
        (13, 1, 0, 30, 30, 2, 0.5),
        (2, 1, 0, 30, 30, 0, 1.0),
        (3, 1, 0, 30, 30, 6, 1.0),
        (5, 1, 0, 30, 30, 1, 0.857143),
        (6, 2, 60_000, 22, 22, 0, 1.0),
        (7, 3, 0, 20, 20, 0, 1.0),
        (9, 4, 0, 6, 6, 1, 1.0),
    ]


def test_detects_variant_with_changed_name_and_pronouns(spark):
    # The question is synthetic test data.
    item = "Maya has 8 pears. She gives her aunt 3, who thanks her. How many has she left herself?"
    variant = "Omar has 9 pears. He gives his aunt 5, who thanks him. How many has he left himself?"
    matches_df = find_contamination(
        frame(spark, [(1, variant)]), frame(spark, [(2, item)], ITEM_SCHEMA)
    )
    assert collect_tuples(matches_df) == [(1, 2, 0, 18, 18, 3, 1.0)]


def test_detects_slot_heavy_questions_with_all_numbers_changed(spark):
    # The questions are synthetic test data. Slots make up most of every window in the second and
    # last questions, and entire windows in the third.
    templates = [
        "Tom runs {} miles in {} hours. Ann runs {} miles in {} hours. Who is faster?",
        "Ida has {} dollars, Max owes {} euros, Lea earns {} yen, Bo pays {} cents.",
        "Find the mean of {} {} {} {} {} {} {} {} {} {} {} {}.",
        "Convert {} feet {} inches to meters.",
    ]
    items = [
        (n, template.format(*range(1, 13))) for n, template in enumerate(templates)
    ]
    docs = [
        (n, template.format(*range(21, 33))) for n, template in enumerate(templates)
    ]
    docs += [(4, docs[1][1].removesuffix("24 cents.")), (5, docs[0][1].split("Ann")[0])]
    assert collect_tuples(
        find_contamination(frame(spark, docs), frame(spark, items, ITEM_SCHEMA))
    ) == [
        (0, 0, 0, 17, 17, 4, 1.0),
        (1, 1, 0, 16, 16, 4, 1.0),
        (2, 2, 0, 16, 16, 12, 1.0),
        (3, 3, 0, 7, 7, 2, 1.0),
        (4, 1, 0, 14, 16, 3, 1.0),
    ]


def test_ignores_unrelated_numeric_text_with_few_shared_words(spark):
    # The question and the tables are synthetic test data.
    other_numbers = " ".join(map(str, range(500, 560)))
    items = [(1, NUMERIC_ITEM), (2, f"Find the mean of {NUMERIC_ITEM}")]
    docs = [
        f"a table of {other_numbers}",
        f"100 101 102 103 104 105 {other_numbers}",
        "the mean of 1 2 3 4 5 6",
    ]
    assert (
        find_contamination(
            frame(spark, enumerate(docs)), frame(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_common_phrase_yields_no_candidate_pairs_but_counts_within_passage(
    spark, monkeypatch
):
    def make_question(seed: int, n_words: int) -> str:
        common_prefix = "which of the following statements best describes the role of"
        return " ".join([common_prefix, *random_words(seed, n_words)])

    def passages_spy(hits, window):
        candidate_pairs.update(map(tuple, hits.select("doc_id", "item_id").collect()))
        return original_passages(hits, window)

    candidate_pairs = set()
    original_passages = decontamination._passages
    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    items_df = frame(spark, [(n, make_question(n, 12)) for n in range(50)], ITEM_SCHEMA)
    docs = [(n, make_question(n, 12)) for n in range(100, 150)] + [
        (7, make_question(7, 3)),
        (8, make_question(8, 2)),
    ]
    assert collect_tuples(find_contamination(frame(spark, docs), items_df)) == [
        (7, 7, 0, 13, 22, 0, 1.0)
    ]
    assert candidate_pairs == {(7, 7)}


def test_drop_contaminated_preserves_other_rows_and_columns(spark, benchmark):
    rows = [
        (1, ORIGINAL_ITEM),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, ORIGINAL_ITEM),
    ]
    filtered_df = drop_contaminated(
        with_conflicting_columns(frame(spark, rows), "item_id"), benchmark
    )
    assert collect_tuples(filtered_df) == [(*row, "mine", "mine") for row in rows[1:]]


def test_empty_inputs_yield_no_contamination(spark, benchmark):
    assert find_contamination(frame(spark, []), benchmark).collect() == []
    assert (
        find_contamination(
            frame(spark, [(1, ORIGINAL_ITEM)]), frame(spark, [], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_substring_search(spark, sample_dir):
    items = sample_rows(sample_dir, "benchmark", "item_id", "text")
    docs = [
        (doc_id, text.upper())
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item.upper() in text
    }
    matches_df = jobs.find_contaminated_documents(spark, sample_dir)
    assert (
        expected and set(matches_df.select("doc_id", "item_id").collect()) == expected
    )
