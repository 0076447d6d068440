"""Exact Jaccard similarity join of documents on their word shingles, using prefix trees.

1. Sort shingles globally by document frequency, rarest first.
2. Apply prefix filtering: similar sets must share a prefix shingle, so sets whose prefix has only
   unique shingles are pruned, which eliminates most documents. Identical sets are deduplicated.
3. Give each prefix shingle a blocking key, ``home``: the smallest id with that shingle in its prefix.
   A set joins one group per key. Similar sets have few distinct keys, so they are rarely replicated.
4. Split groups into chunks of bounded size. A task indexes one chunk in a prefix tree and probes
   it with the same or another chunk.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than
the shingle size becomes a single shingle. Null or blank text yields an empty set and matches
nothing. Shingles are compared by 58-bit hashes. Rows with a null id are ignored.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import batched, compress, count, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    CheckpointStore,
    column,
    compute_task_count,
    to_utf8_bytes,
    with_key_aggregates,
    exclude_ids,
)
from siltbed.llm.components import connected_components
from siltbed.llm.prefix_tree import PrefixTree, to_bitsets
from siltbed.llm.tally import TextBlocks

_SETS_SCHEMA = "id BIGINT, size BIGINT, digest BINARY, shingles BINARY, prefix ARRAY<BIGINT>, n_early INT"
_LINKS_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("one", "other", "n_common", "n_all")
)
_BYTES_PER_SHINGLE = 6
_RARITY_BITS = np.uint64(6)
_SHINGLES_PER_CHUNK = 1_000_000
_CHUNKS_PER_PARENT = 64
_BYTES_PER_TASK = 16 << 20


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets, and the mapping from documents to sets."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_size: int = 256,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    ``pairs`` has ``left_id < right_id`` and ``jaccard``; each set is identified by its smallest
    document id. ``members`` has each row's id, ``n_shingles`` and that ``representative_id``.
    The pair count is quadratic in the number of near duplicates; use
    :func:`find_near_duplicate_groups` to avoid materializing every pair.
    """
    with CheckpointStore(docs.sparkSession, "jaccard") as checkpoints:
        join = _SimilarityJoin(
            docs,
            id_col,
            text_col,
            _Shingles(shingle_words, threshold),
            chunk_size,
            checkpoints,
        )
        pairs = join.all_links().selectExpr(
            "least(one, other) AS left_id",
            "greatest(one, other) AS right_id",
            "n_common / n_all AS jaccard",
        )
        singletons = join.sets.where("digest IS NULL").selectExpr(
            "id", "size", "id AS first"
        )
        members = singletons.union(join.copies).toDF(
            id_col, "n_shingles", "representative_id"
        )
        result_store = CheckpointStore(docs.sparkSession, "pairs")
        pairs = pairs.where("left_id < right_id").distinct()
        return SimilarPairs(result_store.save(pairs), result_store.save(members))


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_size: int = 256,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Two documents are connected if their Jaccard similarity is at least ``threshold``. Rows with the
    same id keep separate sets but belong to one component. Other columns are ignored. ``chunk_size``
    bounds the number of sets per prefix tree and does not affect the result.
    """
    with CheckpointStore(docs.sparkSession, "jaccard") as checkpoints:
        join = _SimilarityJoin(
            docs,
            id_col,
            text_col,
            _Shingles(shingle_words, threshold),
            chunk_size,
            checkpoints,
        )
        groups = join.sets.join(
            join.components().toDF("id", "root"), "id", "left"
        ).select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "id").alias("component_id"),
        )
        return CheckpointStore(docs.sparkSession, "groups").save(groups)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with a null id or no words are kept.
    """
    groups = find_near_duplicate_groups(
        docs, threshold, shingle_words, id_col, text_col
    )
    duplicates = groups.toDF("id", "size", "root").where("id <> root")
    return exclude_ids(docs, id_col, duplicates.select("id"))


@dataclass(frozen=True)
class _Shingles:
    """Builds sorted shingle sets for a block of texts."""

    n_words: int
    threshold: float

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def counts(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct shingles and their document frequencies, capped at 255."""
        shingles = np.sort(self._sets(block["text"])[0])
        starts = np.flatnonzero(arrays.is_run_start(shingles))
        counts = np.minimum(np.diff(starts, append=len(shingles)), 0xFF)
        return shingles[starts], counts.astype(np.uint8)

    def ordered(self, block: pa.Table, log_freqs: np.ndarray) -> pa.Table:
        """Return each text's set size and, for match candidates, its shared shingles in global order."""
        shingles, offsets = self._sets(block["text"])
        log_freqs = log_freqs[np.unique(shingles, return_inverse=True)[1]]
        unique_counts = np.diff(
            arrays.lengths_to_offsets(log_freqs == 0)[offsets]
        ).tolist()
        threshold, rows = self.ratio, []
        min_overlap_with_larger = 2 * threshold / (1 + threshold)
        for (start, end), n_unique in zip(pairwise(offsets.tolist()), unique_counts):
            size = end - start
            n_shared = end - start - n_unique
            if (
                not size
                or n_shared * threshold.denominator < size * threshold.numerator
            ):
                rows.append((None,) * 4)
                continue
            sort_keys = (
                log_freqs[start:end].astype(np.uint64) << np.uint64(64) - _RARITY_BITS
            )
            sort_keys = np.sort(sort_keys | shingles[start:end] >> _RARITY_BITS)
            shared = sort_keys[n_unique:]
            prefix = shared[: n_shared - ceil(threshold * size) + 1].view(np.int64)
            index_prefix_len = n_shared - ceil(min_overlap_with_larger * size) + 1
            digest = blake2b(sort_keys, digest_size=16).digest()
            rows.append((digest, shared.tobytes(), prefix, index_prefix_len))

        digests, shared, prefixes, index_prefix_len = zip(*rows)
        return pa.table(
            {
                "id": block["id"],
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(shared, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "n_early": pa.array(index_prefix_len, pa.int32()),
            }
        )

    def _sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_to_bytes(texts)
        word_hashes, offsets = arrays.hash_words(
            np.frombuffer(data.tobytes().lower(), "u1"), offsets
        )
        shingles = self._hashes(word_hashes, self.n_words)
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.n_words:
                sorted_shingles = np.sort(shingles[start : end - self.n_words + 1])
                sets.append(sorted_shingles[arrays.is_run_start(sorted_shingles)])
            else:
                sets.append(self._hashes(word_hashes[start:end], max(end - start, 1)))
        return np.concatenate(sets), arrays.lengths_to_offsets(
            np.array([len(s) for s in sets])
        )

    @staticmethod
    def _hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
        hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= arrays.GOLDEN_GAMMA
            hashes ^= hashes >> np.uint64(29)
        return hashes


def _log_document_frequencies(
    facts: np.ndarray, blocks: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum per-block counts into log-scaled document frequencies, where 0 means a single document."""
    counts = np.add.reduceat(facts.ravel().astype(np.int64), starts)
    return np.minimum(2 * np.log2(counts), 2**_RARITY_BITS - 1).astype(np.uint8)


class _SimilarityJoin:
    """Self-join of a corpus's shingle sets, grouped so that every similar pair shares a group."""

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        shingles: _Shingles,
        chunk_size: int,
        checkpoints: CheckpointStore,
    ) -> None:
        self._ratio = shingles.ratio
        self._chunk_size = chunk_size
        self._steps = checkpoints
        texts = docs.select(
            column(id_col).cast("long").alias("id"),
            to_utf8_bytes(text_col).alias("text"),
        )
        with CheckpointStore(docs.sparkSession, "shingles") as temp_store:
            blocks = TextBlocks(texts.where("id IS NOT NULL"), temp_store)
            log_freqs = temp_store.save(
                blocks.tally(
                    shingles.counts, _log_document_frequencies, _BYTES_PER_SHINGLE
                )
            )
            self.sets = checkpoints.save(
                blocks.with_answers(log_freqs, shingles.ordered, _SETS_SCHEMA), "sets"
            )
        self._open = self.sets.where("digest IS NOT NULL")
        with_representative = with_key_aggregates(
            self._open, "digest", "id", F.min("id").alias("first")
        )
        self.copies = with_representative.select("id", "size", "first")
        self._members = checkpoints.save(self._group_members(), "members")

    def all_links(self) -> DataFrame:
        return self._links(
            _assign_chunks(self._members, self._chunk_size), _chunks_below("n_chunks")
        )

    def components(self) -> DataFrame:
        """Compute the connected components of the similarity graph in two passes.

        The first pass compares chunks along a tree, which connects most of a large group in linear
        time. The second compares each member outside the group's largest component with all others.
        """
        members = _assign_chunks(self._members, self._chunk_size)
        duplicate_edges = self.copies.select("id", "first")
        edges = self._links(members, _parent_and_child_chunks(), spanning=True)
        roots = connected_components(
            edges.select("one", "other").union(duplicate_edges), self._steps
        )

        large_groups = members.where("n_chunks > 1").join(
            roots.toDF("id", "root"), "id", "left"
        )
        large_groups = self._steps.save(
            large_groups.selectExpr("home", "id", "size", "nvl(root, id) AS root")
        )
        if large_groups.isEmpty():
            return roots
        rechunked = _rechunk_by_component(large_groups, self._chunk_size, self._steps)
        edges = self._links(rechunked, _chunks_below("n_partners"), spanning=True)
        return connected_components(
            edges.select("one", "other").union(roots), self._steps
        )

    def _group_members(self) -> DataFrame:
        """Assign each distinct set to candidate groups based on its prefix shingles.

        The first shingle shared by two similar sets is in both prefixes, and in the index prefix
        (the first ``n_early`` shingles) of at least one.
        """
        representatives = self._open.groupBy("digest").agg(F.min("id").alias("id"))
        distinct_sets = self._open.join(representatives, ["digest", "id"], "left_semi")
        prefixes = distinct_sets.selectExpr(
            "id", "size", "n_early", "posexplode(prefix) AS (place, shingle)"
        ).selectExpr("id", "size", "shingle", "place < n_early AS early")
        is_candidate = F.expr("count(*) > 1 AND max(early) AS useful")
        keyed_prefixes = with_key_aggregates(
            prefixes, "shingle", "id", F.min("id").alias("home"), is_candidate
        )
        return keyed_prefixes.where("useful").select("home", "id", "size").distinct()

    def _links(
        self, members: DataFrame, paired_chunks: Column, spanning: bool = False
    ) -> DataFrame:
        """Find similarity edges between each chunk and its ``paired_chunks`` in the same group."""
        assignments = members.withColumn(
            "partner", F.explode(paired_chunks)
        ).selectExpr(
            "id",
            "size",
            "xxhash64(home, least(chunk, partner), greatest(chunk, partner)) AS tree",
            "chunk <= partner AS is_probe",
            "chunk >= partner AS is_stored",
        )
        assignments = self._steps.save(assignments, "placed")
        n_bytes = 8 * (assignments.agg(F.sum("size")).first()[0] or 0)
        threshold = self._ratio

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_prefix_trees(batches, threshold, spanning)

        return (
            self._open.join(assignments.drop("size").hint("shuffle_hash"), "id")
            .select("tree", "is_stored", "is_probe", "id", "size", "shingles")
            .repartition(
                compute_task_count(self._steps.spark, n_bytes, _BYTES_PER_TASK), "tree"
            )
            .sortWithinPartitions("tree", "is_stored", F.desc("is_probe"), "id")
            .mapInArrow(
                search_partition,
                ", ".join(f"{name} BIGINT" for name in _LINKS_SCHEMA.names),
            )
        )


def _n_chunks(chunk_size: int, predicate: str = "true") -> Column:
    by_count = f"count_if({predicate}) / {chunk_size}"
    by_size = f"sum(if({predicate}, size, 0)) / {_SHINGLES_PER_CHUNK}"
    return F.expr(f"ceil(greatest({by_count}, {by_size}))")


def _assign_chunks(members: DataFrame, chunk_size: int) -> DataFrame:
    with_chunk_counts = with_key_aggregates(
        members, "home", "id", _n_chunks(chunk_size).alias("n_chunks")
    )
    return with_chunk_counts.withColumn(
        "chunk", F.pmod(F.xxhash64("home", "id"), "n_chunks")
    )


def _rechunk_by_component(
    members: DataFrame, chunk_size: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Rechunk each group, isolating its largest component to skip comparisons within it."""
    keyed_members = members.withColumn("part", F.xxhash64("home", "root"))
    with_component_size = with_key_aggregates(
        keyed_members, "part", "id", F.count("*").alias("n_linked")
    )
    largest_component = F.max(F.struct("n_linked", "root"))["root"].alias("bulk")
    with_chunk_counts = with_key_aggregates(
        checkpoints.save(
            with_key_aggregates(with_component_size, "home", "id", largest_component),
            "bulks",
        ),
        "home",
        "id",
        _n_chunks(chunk_size, "root <> bulk").alias("n_outside"),
        _n_chunks(chunk_size, "root = bulk").alias("n_inside"),
    )
    hash_expr = "xxhash64(home, id)"
    return with_chunk_counts.where("n_outside > 0").selectExpr(
        "home",
        "id",
        "size",
        f"if(root = bulk, n_outside + pmod({hash_expr}, n_inside), pmod({hash_expr}, n_outside)) AS chunk",
        "if(root = bulk, n_outside, n_outside + n_inside) AS n_partners",
    )


def _chunks_below(limit: str) -> Column:
    return F.expr(f"sequence(0L, {limit} - 1)")


def _parent_and_child_chunks() -> Column:
    first_child = f"chunk * {_CHUNKS_PER_PARENT}"
    children = f"sequence({first_child}, least({first_child} + {_CHUNKS_PER_PARENT}, n_chunks) - 1)"
    parent = f"array(chunk DIV {_CHUNKS_PER_PARENT})"
    return F.expr(
        f"if({first_child} < n_chunks, array_union({parent}, {children}), {parent})"
    )


def _search_prefix_trees(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in arrays.split_batches_by_bytes(batches, "shingles", 1 << 20):
            yield from zip(
                *(values.to_numpy(False).tolist() for values in batch.columns)
            )

    def iter_edges() -> Iterator[tuple[int, int, int, int]]:
        for _, members in groupby(iter_rows(), itemgetter(0)):
            _, is_stored, is_probe, ids, sizes, shingles = zip(*members)
            offsets = arrays.lengths_to_offsets(
                np.array([len(packed) // 8 for packed in shingles])
            )
            bitsets = to_bitsets(np.frombuffer(b"".join(shingles), np.uint64), offsets)
            tree = PrefixTree(bitsets, sizes, list(compress(count(), is_stored)))
            matches = tree.similar(list(compress(count(), is_probe)), threshold)
            if spanning:
                yield from (
                    (src, dst, 0, 0) for src, dst in _to_star_edges(matches, ids)
                )
            else:
                yield from (
                    (ids[a], ids[b], n, sizes[a] + sizes[b] - n) for a, b, n in matches
                )

    for edge_batch in batched(iter_edges(), 10_000):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), _LINKS_SCHEMA)


def _to_star_edges(
    edges: Iterable[tuple[int, int, int]], ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Reduce edges to a spanning forest that connects each id to the smallest id in its component."""
    components = [[node] for node in range(len(ids))]
    for src, dst, _ in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger.extend(smaller)
            for node in smaller:
                components[node] = larger
    for node, component in enumerate(components):
        if node == component[0]:
            root = min(ids[i] for i in component)
            yield from ((root, ids[i]) for i in component if ids[i] != root)
