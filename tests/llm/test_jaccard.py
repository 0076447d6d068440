import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltbed.llm import jobs
from siltbed.llm.arrays import lengths_to_offsets
from siltbed.llm.cluster import CheckpointStore
from siltbed.llm.components import connected_components
from siltbed.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from siltbed.llm.prefix_tree import PrefixTree, to_bitsets
from tests.llm.support import (
    frame,
    random_words,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(words[start : start + width] for start in starts)


def all_links(
    shingle_sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], Fraction]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarities = {
        (left, right): Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        for (left, right), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def brute_force_groups(rows: list[tuple], threshold: str, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in all_links(shingle_sets, threshold):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
            for doc_id, _ in rows
        ),
        key=repr,
    )


def make_edge_case_rows() -> list[tuple]:
    """Build near-duplicates above and below the threshold, a long transitive chain, and edge cases."""
    rng, texts = random.Random(0), []
    for group_seed, n_copies in enumerate([70, 12, 3, 2]):
        for _ in range(n_copies):
            words = random_words(group_seed, 80)[: rng.randint(74, 80)]
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(5, 70, 9)] = rng.choice(["one", "two"])
            texts.append(" ".join(words))
    chain_words = random_words(8, 400)
    long_doc_words = random_words(9, 40_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[500:]),
        None,
        None,
        "",
        " \t\n",
        "Hi",
        "hi ",
        "hi you",
    ]
    texts += [
        "É",
        "é",
        "a\vb\fc\rd",
        "A B C D",
        "a b c d",
        "la " * 500,
        "la " * 9,
        "x\0",
        "x",
    ]
    rng.shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sampled_from(["0.3", "0.75", "1"]),
)
def test_prefix_tree_matches_brute_force(sets, threshold):
    sizes = [len(elements) for elements in sets]
    members = range(len(sets))
    bitsets = to_bitsets(
        np.array([n for elements in sets for n in elements]),
        lengths_to_offsets(np.array(sizes)),
    )
    actual = sorted(
        PrefixTree(bitsets, sizes, members).similar(members, Fraction(threshold))
    )
    expected_pairs = sorted(all_links(dict(enumerate(sets)), threshold))
    assert actual == [
        (left, right, len(sets[left] & sets[right])) for left, right in expected_pairs
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_size"), [("0.9", 3, 5), ("0.8", 5, 256)]
)
def test_groups_match_brute_force(spark, threshold, width, chunk_size):
    docs_df = frame(spark, rows := make_edge_case_rows())
    groups_df = find_near_duplicate_groups(
        docs_df, float(threshold), width, chunk_size=chunk_size
    )
    assert collect_tuples(groups_df) == brute_force_groups(rows, threshold, width)


def test_similar_pairs_and_members_match_brute_force(spark):
    rows = make_edge_case_rows()
    pairs_df, members_df = find_similar_pairs(frame(spark, rows), chunk_size=8)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    similarities = all_links(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, "0.8"
    )
    assert collect_tuples(pairs_df) == sorted(
        ((*pair, float(similarity)) for pair, similarity in similarities.items()),
        key=repr,
    )
    expected = [
        (doc_id, len(shingle_set), canonical_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert collect_tuples(members_df) == sorted(expected, key=repr)


def test_job_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(
        jobs.near_duplicates(spark, sample_dir)
    ) == brute_force_groups(rows, "0.9", 3)


def test_deduplication_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(spark, rows), "id", "root")
    )
    expected = [(1, "a b"), (1, "a b"), (3, None), (4, None), (None, "a b")]
    assert collect_tuples(deduplicated_df) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]


def test_empty_input_yields_no_groups(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    with CheckpointStore(spark) as checkpoints:
        roots = dict(
            connected_components(
                frame(spark, edges, "a INT, b INT"), checkpoints
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 130), 999], 100
    )
