"""Approximate maximum inner product search using multi-index hashing.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
Each task searches one shard for one block of queries. A query expands its Hamming radius and scores
the candidates on the original vectors, until any vector better than its current k-th best would
have been found with high probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, pi, sqrt
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    CheckpointStore,
    bounded_sample,
    column,
    distribute_package,
)
from siltbed.llm.hamming import (
    SUBSTRING_BITS,
    HammingBall,
    BinaryEncoder,
    MultiIndex,
    l2_norms,
)

_SHARD_BYTES = 48 << 20
_QUERIES_PER_BLOCK = 4_096
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class VectorIndex:
    """Approximate nearest neighbour index. ``rows`` has ``id``, ``vector`` and binary ``code``.

    Rows are excluded if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Other columns are ignored.
    """

    rows: DataFrame
    coder: BinaryEncoder

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_substrings: int = 20,
        sample_size: int = 5_000,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Self:
        """Fit the rotations on at most ``sample_size`` vectors, then encode every row."""
        distribute_package(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        n_dims = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = bounded_sample(valid_df, F.col("id"), sample_size).toArrow()["vector"]
        encoder = BinaryEncoder.fit(_to_matrix(sample, n_dims), n_substrings)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = encoder.encode(_to_matrix(batch["vector"], n_dims)).ravel()
                offsets = np.arange(len(batch) + 1) * n_substrings
                yield batch.append_column(
                    "code", arrays.to_binary_array(codes, offsets)
                )

        encoded_df = valid_df.mapInArrow(
            encode_batches, "id BIGINT, vector ARRAY<DOUBLE>, code BINARY"
        )
        return cls(
            CheckpointStore(vectors.sparkSession, "index").save(encoded_df), encoder
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 0.95,
        shard_size: int | None = None,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate top ``k`` matches for each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``confidence`` is the probability, assuming independent bits, that a vector scoring as high
        as a shard's k-th best lies within the final radius. Ties go to the smaller id. A query
        never matches its own id, and duplicate ids count once, with their best score. Larger shards
        need fewer probes overall, so ``shard_size`` defaults to as many rows as fit in 48 MB.
        """
        queries = _filter_valid_vectors(queries, id_col, vector_col)
        encoder = self.coder
        n_dims, n_bits = encoder.rotation.shape
        shard_size = shard_size or ceil(
            _SHARD_BYTES / 8 / (n_dims + n_bits // SUBSTRING_BITS)
        )
        n_shards = ceil(max(self.rows.count(), 1) / shard_size)
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            ceil(queries.count() / _QUERIES_PER_BLOCK), ceil(n_cores / n_shards)
        )
        z_score = NormalDist().inv_cdf(confidence)

        def replicate_to_tiles(
            df: DataFrame, first_tile_expr: str, n_tiles: int, step: int
        ) -> GroupedData:
            tiles_expr = f"sequence({first_tile_expr}, {first_tile_expr} + {(n_tiles - 1) * step}, {step})"
            tiled_df = df.selectExpr(
                "*", f"explode(CAST({tiles_expr} AS ARRAY<INT>)) AS tile"
            )
            return tiled_df.repartitionById(n_shards * n_blocks, "tile").groupBy("tile")

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            result_batches = (
                _Shard(shard, encoder).search(block, k, z_score)
                if shard and block
                else []
            )
            return pa.Table.from_batches(
                result_batches, _RESULT_SCHEMA
            ).combine_chunks()

        shards = replicate_to_tiles(
            self.rows, f"pmod(xxhash64(id), {n_shards}) * {n_blocks}", n_blocks, 1
        )
        query_blocks = replicate_to_tiles(
            queries, f"pmod(hash(id), {n_blocks})", n_shards, n_blocks
        )
        candidates_df = shards.cogroup(query_blocks).applyInArrow(
            search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates_df.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )


class _Shard:
    def __init__(self, rows: pa.Table, encoder: BinaryEncoder) -> None:
        self._coder = encoder
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], len(encoder.rotation))
        codes, _ = arrays.flatten_to_bytes(rows["code"])
        self._index = MultiIndex(codes.view("<u2").reshape(len(rows), -1))
        norms = l2_norms(self._vectors)
        self._shortest = norms.min()
        self._longest = norms.max()

    def search(
        self, queries: pa.Table, k: int, z_score: float
    ) -> Iterator[pa.RecordBatch]:
        vectors = _to_matrix(queries["vector"], self._vectors.shape[1])
        results: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        codes = self._coder.encode(vectors)
        for query_id, query, code in zip(queries["id"].to_pylist(), vectors, codes):
            ids, scores = results.get(query_id, (np.empty(0, np.int64), np.empty(0)))
            ball = HammingBall(self._index, code)
            target_radius = self._index.n_bits
            while ball.radius < target_radius:
                candidates = ball.grow(
                    min(target_radius, ball.radius + self._index.n_tables)
                )
                candidates = candidates[self._ids[candidates] != query_id]
                if len(candidates):
                    products = np.einsum("ij,j->i", self._vectors[candidates], query)
                    ids = np.append(ids, self._ids[candidates])
                    scores = np.append(scores, products)
                    ids, scores = _top_k(ids, scores, k)
                    if len(ids) == k:
                        target_radius = self._radius_for(
                            scores[-1], np.linalg.norm(query), z_score
                        )
            results[query_id] = ids, scores
        for query_id, (ids, scores) in results.items():
            yield pa.record_batch(
                [np.full(len(ids), query_id), ids, scores], _RESULT_SCHEMA
            )

    def _radius_for(self, score: float, query_norm: float, z_score: float) -> int:
        """Estimate the Hamming radius needed to find vectors that score at least ``score``.

        A vector at angle ``a`` from the query differs in each bit with probability ``a / pi``.
        """
        norm_product = query_norm * (self._longest if score > 0 else self._shortest)
        p_flip = (
            acos(min(1.0, max(-1.0, score / norm_product))) / pi
            if norm_product
            else 1.0
        )
        n_bits = self._index.n_bits
        return min(
            n_bits,
            ceil(n_bits * p_flip + z_score * sqrt(n_bits * p_flip * (1 - p_flip))),
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    typed_df = vectors.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, part -> abs(part) < double('infinity'))"
    return typed_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, part -> part <> 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padded or truncated to ``n_dims`` columns.

    Truncation preserves inner products, as the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]
