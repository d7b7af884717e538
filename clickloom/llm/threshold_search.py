"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are split into a few slices. Each slice ranks the vectors in a list by partial score, and a vector's
full score is the sum of its partial scores.

1. Collect the top entries of each list. The k-th best score among those vectors is a safe cutoff for the query.
2. Broadcast the cutoffs. A vector that reaches a cutoff must score at least ``cutoff / lists`` in some list, so
   only entries at or above that threshold are collected.
3. Compute exact scores for candidates whose upper bound reaches the cutoff, and keep the top k.

Each task holds complete vectors, so it scores its candidates locally and emits at most k per query, even with ties.
Queries are broadcast in blocks of bounded size to avoid shuffling the vectors.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import union_by_name
from clickloom.llm.workers import rebatch, ship_library
from clickloom.scratch import materialize

_HITS_SCHEMA = "query int, vec_id long, score long"
_TILE_VECTORS = 4096
_TILE_QUERIES = 256
_MAX_SQUARED_NORM = 2.0**61
_NO_SCORE = -(1 << 62)
_ROWS_PER_PARTITION_ID = 1 << 33


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> Self:
        """Load vectors, truncating or zero-padding to the longest query's ``width``. Scores are unaffected."""
        lengths = batch["vector"].value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = (
            pc.list_slice(batch["vector"], 0, width).flatten().to_numpy()
        )
        return cls(batch["vec_id"].to_numpy(), matrix)

    def part(self, rows: slice) -> Self:
        return _Vectors(self.ids[rows], self.matrix[rows])

    @property
    def longest(self) -> float:
        return float(np.einsum("ij,ij->i", self.matrix, self.matrix).max()) ** 0.5


class _TopKHits:
    """Tracks the running top ``k`` hits per query, ordered by descending score, then ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        kth_scores = self.scores[query_idx, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_idx, -1])
        )
        changed_idx = np.unique(query_idx[is_better])
        query_idx = np.concatenate([np.repeat(changed_idx, k), query_idx[is_better]])
        ids = np.concatenate([self.ids[changed_idx].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[changed_idx].ravel(), scores[is_better]])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], changed_idx)[:, None] + np.arange(k)
        ]
        self.scores[changed_idx], self.ids[changed_idx] = scores[top_idx], ids[top_idx]

    def to_batch(self) -> pa.RecordBatch:
        has_score = self.scores > _NO_SCORE
        query_idx = np.nonzero(has_score)[0].astype(np.int32)
        return pa.record_batch(
            {
                "query": query_idx,
                "vec_id": self.ids[has_score],
                "score": self.scores[has_score],
            }
        )


def _score_lists(
    queries: _Vectors, vectors: _Vectors, lists: int
) -> Iterator[np.ndarray]:
    """Yield each slice's partial scores, one row per query, in the fastest dtype that represents them exactly."""
    score_bound = queries.longest * vectors.longest
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    self_match_cols = np.flatnonzero(np.isin(vectors.ids, queries.ids))
    query_idx, match_idx = np.nonzero(
        queries.ids[:, None] == vectors.ids[self_match_cols]
    )
    for left, right in zip(
        *(np.array_split(side.matrix, lists, axis=1) for side in (queries, vectors))
    ):
        scores = left.astype(dtype) @ right.astype(dtype).T
        scores[query_idx, self_match_cols[match_idx]] = _NO_SCORE
        yield scores


def _find_top_k_cells(score_lists: Iterable[np.ndarray], k: int) -> np.ndarray:
    """Phase 1: return the flat indices of the tile's cells that rank in the top ``k`` of any list."""
    cells = []
    for scores in score_lists:
        flat_scores = scores.ravel()
        row_starts = np.arange(0, scores.size, scores.shape[1])
        for _ in range(min(k, scores.shape[1])):
            top_idx = row_starts + scores.argmax(axis=1)
            cells.append(top_idx[flat_scores[top_idx] > _NO_SCORE])
            flat_scores[top_idx] = _NO_SCORE
    return np.unique(np.concatenate(cells))


def _find_candidates(
    score_lists: Iterable[np.ndarray], cutoffs: np.ndarray, lists: int
) -> np.ndarray:
    """Phase 2: return cells that meet the uniform threshold in any list and whose upper bound reaches the cutoff."""
    thresholds = -(-cutoffs // lists)
    cells, partial_scores = [], []
    for scores in score_lists:
        min_scores = np.maximum(thresholds, _NO_SCORE // 2).astype(scores.dtype)
        cells.append(np.flatnonzero(scores >= min_scores[:, None]))
        partial_scores.append(scores.ravel()[cells[-1]].astype(np.int64))
    cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    query_idx = cells // scores.shape[1]
    max_unseen_scores = thresholds[query_idx] - 1
    upper_bounds = lists * max_unseen_scores
    np.add.at(
        upper_bounds,
        inverse,
        np.concatenate(partial_scores) - max_unseen_scores[inverse],
    )
    return cells[upper_bounds >= cutoffs[query_idx]]


def _compute_exact_scores(
    queries: _Vectors, vectors: _Vectors, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Phase 3: yield the query index, vector id and exact score of each cell, in batches."""
    for start in range(0, len(cells), _TILE_VECTORS):
        query_idx, vec_idx = np.divmod(
            cells[start : start + _TILE_VECTORS], len(vectors.ids)
        )
        yield query_idx, vectors.ids[vec_idx], np.einsum(
            "ij,ij->i", queries.matrix[query_idx], vectors.matrix[vec_idx]
        )


def _scan_partition(
    batches: Iterable[pa.RecordBatch],
    block: Broadcast,
    cutoffs: Broadcast | None,
    k: int,
    lists: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top hits among each list's top ``k``, or among all candidates if ``cutoffs`` is given."""
    top_k = _TopKHits(len(block.value.ids), k)
    for batch in rebatch(
        batches, lambda rows: np.ones(rows.num_rows, np.int64), _TILE_VECTORS
    ):
        vectors = _Vectors.of(batch, block.value.matrix.shape[1])
        for start in range(0, len(top_k.ids), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            queries = block.value.part(tile)
            score_lists = _score_lists(queries, vectors, lists)
            if cutoffs is None:
                cells = _find_top_k_cells(score_lists, k)
            else:
                cells = _find_candidates(
                    score_lists,
                    np.maximum(cutoffs.value[tile], top_k.scores[tile, -1]),
                    lists,
                )
            for query_idx, ids, scores in _compute_exact_scores(
                queries, vectors, cells
            ):
                top_k.add(start + query_idx, ids, scores)
    yield top_k.to_batch()


def _search_block(
    queries: _Vectors, vectors: DataFrame, k: int, lists: int
) -> DataFrame:
    spark = vectors.sparkSession
    block = spark.sparkContext.broadcast(queries)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )

    def find_top_hits(cutoffs: Broadcast | None) -> DataFrame:
        hits = vectors.mapInArrow(
            partial(_scan_partition, block=block, cutoffs=cutoffs, k=k, lists=lists),
            _HITS_SCHEMA,
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    kth_hits = find_top_hits(None).filter(F.col("rank") == k).toArrow()
    lower_bounds = np.full(len(queries.ids), _NO_SCORE)
    lower_bounds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    cutoffs = spark.sparkContext.broadcast(lower_bounds)

    query_id_lookup = pa.table(
        {"query": np.arange(len(lower_bounds), dtype=np.int32), "query_id": queries.ids}
    )
    hits = find_top_hits(cutoffs).join(
        F.broadcast(spark.createDataFrame(query_id_lookup)), "query"
    )
    result = materialize(hits.select("query_id", "rank", "vec_id", "score"), "nearest")
    block.destroy()
    cutoffs.destroy()
    return result


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize(
        df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)),
        "vectors",
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lists: int = 2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are broken by
    ascending id, and a query never matches its own id. Rows are not deduplicated. Shorter vectors are zero-padded.
    A row is dropped if its id or vector is null, if the vector contains a null, or if its norm is large enough to
    overflow a score. ``lists`` and ``block_bytes`` (the query block size) do not affect the result.
    """
    if min(k, lists, block_bytes) < 1:
        raise ValueError("k, lists and block_bytes must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_queries, width = queries.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_blocks = min(n_queries, -(-n_queries * 8 * (width + 2 * k) // block_bytes))
    # Assign rows round-robin within each partition, so a block exceeds the average by at most one row per partition.
    row_idx = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
        + F.spark_partition_id()
    )
    blocks_df = (
        materialize(queries.withColumn("block", row_idx % n_blocks), "queries")
        if n_blocks > 1
        else None
    )

    results = (
        [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
        if not n_blocks
        else []
    )
    for block_id in range(n_blocks):
        rows = (
            (blocks_df.filter(F.col("block") == block_id) if blocks_df else queries)
            .toArrow()
            .combine_chunks()
        )
        results += [
            _search_block(_Vectors.of(batch, width), vectors, k, lists)
            for batch in rows.to_batches()
            if batch
        ]
    return union_by_name(results)
