"""Exact top-k search by inner product, with branch and bound over vectors in columnar layout.

This follows de Vries et al., "Efficient k-NN search on vertically decomposed data" (2002). Scores
are accumulated over a few dimensions at a time. By the Cauchy-Schwarz inequality, the remaining
dimensions add at most the product of the two remaining norms. Candidates whose upper bound is below
the current k-th best score are pruned, and the rest are compacted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import top_n_per_group
from feedtide.sinks.scratch import materialize

_DIMENSIONS_PER_STEP = 8
# Query and candidate batch sizes. Each candidate batch tightens the pruning threshold for the next.
_QUERY_GROUP, _SLAB = 16, 2048
# Limits on the product of two norms below which the inner product is exact in float64 and int64, respectively.
_FITS_DOUBLE, _FITS_LONG = 2**52, 9e18
# A score that overflows int64 is null, and sorts by its signed bit length and then by its bytes.
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score", "bits"], pa.int64())
    | {"bytes": pa.binary()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where that is not finite.

    The results are doubles, so values outside the int64 range are also represented exactly.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < _FITS_DOUBLE, F.floor(x).cast("double")).when(
            F.abs(x) < math.inf, x
        )

    return F.transform(vector.cast("array<double>"), lambda x: safe_floor(x * scale))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 8192,
    candidate_block_rows: int = 16384,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id, rank, vec_id, score`` rows.

    Both inputs are ``vec_id, vector`` rows with integer components; other columns are ignored.
    A candidate with the query's own id is skipped, and ties go to the smaller id. Shorter vectors
    are zero-padded. Rows are dropped if their id, vector or any component is null. Duplicate
    candidates are ranked separately, while queries are deduplicated.

    The integers may be stored as doubles, as returned by :func:`quantize`. Ranks are exact at any
    magnitude; a ``score`` that does not fit in 64 bits is null.

    Both sides are partitioned into blocks of about the given sizes. Each pair of blocks is searched in
    one task and emits at most ``k`` rows per query. Repeated ids or vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _with_salt(_filter_valid_vectors(queries).distinct())
    candidates = _with_salt(_filter_valid_vectors(candidates))
    query_blocks = max(1, math.ceil(queries.count() / query_block_rows))
    candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block_rows))

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            F.col("vector").alias(block_col.removesuffix("_block")),
            F.pmod("draw", F.lit(num_blocks)).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
                other_col
            ),
        )

    tiles = assign_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).unionByName(
        assign_tiles(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        ),
        allowMissingColumns=True,
    )
    local_top_k = tiles.groupBy("query_block", "candidate_block").applyInArrow(
        lambda tile: _search_tile(tile, k),
        "query_id long, vec_id long, score long, bits long, bytes binary",
    )
    top_k = top_n_per_group(
        local_top_k,
        ["query_id"],
        [F.desc("bits"), F.desc("bytes"), F.desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "double"
        if dict(vectors.dtypes)["vector"] in ("array<double>", "array<float>")
        else "long"
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    return df.filter(
        F.isnotnull("vec_id")
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add the per-row salt ``draw``, materialized so that task retries assign rows to the same blocks."""
    return materialize(df.withColumn("draw", F.hash(F.monotonically_increasing_id())))


class ColumnarVectors:
    """Vectors in dimension-major order, with the norm of the remaining dimensions after each step."""

    def __init__(self, vectors: pa.Array, num_dims: int) -> None:
        lengths = pc.list_value_length(vectors).to_numpy()
        step_count = max(1, math.ceil(num_dims / _DIMENSIONS_PER_STEP))
        values = vectors.flatten().to_numpy()
        padded = np.zeros(
            (len(vectors), step_count * _DIMENSIONS_PER_STEP), values.dtype
        )
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        self.steps = np.ascontiguousarray(padded.T).reshape(
            step_count, _DIMENSIONS_PER_STEP, len(vectors)
        )
        squared_norms = np.square(self.steps, dtype=float).sum(axis=1)
        norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        # Inflate the norms slightly so that rounding never makes an upper bound too low.
        self.remaining = np.vstack([norms[1:], np.zeros(len(vectors))]) * (1 + 1e-9)
        self.longest = norms[0].max(initial=0)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    sides = (
        _split_by_norm(tile.select(["vec_id", side]).drop_null().sort_by("vec_id"))
        for side in ("query", "candidate")
    )
    batches = [
        batch
        for queries, candidates in product(*sides)
        for batch in _search_top_k(queries, candidates, k)
    ]
    return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()


def _split_by_norm(rows: pa.Table) -> list[pa.Table]:
    """Split off large-norm vectors, so that only pairs involving them can need arbitrary precision."""
    vectors = rows.column(1).combine_chunks()
    squares = np.square(vectors.flatten().to_numpy(), dtype=float)
    has_large_norm = (
        np.bincount(pc.list_parent_indices(vectors).to_numpy(), squares, len(rows))
        >= _FITS_LONG
    )
    return [
        rows.filter(mask) for mask in (~has_large_norm, has_large_norm) if mask.any()
    ]


def _search_top_k(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    vectors = (
        query_rows["query"].combine_chunks(),
        candidate_rows["candidate"].combine_chunks(),
    )
    num_dims = max(pc.max(pc.list_value_length(side)).as_py() for side in vectors)
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    queries, candidates = (ColumnarVectors(side, num_dims) for side in vectors)
    score_bound = queries.longest * candidates.longest
    search = _search_arbitrary_precision
    if score_bound < _FITS_LONG:
        # Prefer floats where they are exact, since their matrix multiplication is much faster.
        search = branch_and_bound
        dtype = float if score_bound < _FITS_DOUBLE else np.int64
        queries.steps, candidates.steps = queries.steps.astype(
            dtype
        ), candidates.steps.astype(dtype)

    # The search includes self-matches, so fetch extra results and filter them out afterwards.
    self_match_counts = np.searchsorted(
        candidate_ids, query_ids, "right"
    ) - np.searchsorted(candidate_ids, query_ids)
    for start in range(0, len(query_ids), _QUERY_GROUP):
        group = slice(start, start + _QUERY_GROUP)
        rows, scores = search(
            queries, group, candidates, k + self_match_counts[group].max()
        )
        query_id_grid = np.broadcast_to(query_ids[group, None], rows.shape)
        is_not_self = candidate_ids[rows] != query_id_grid
        mask = is_not_self & (is_not_self.cumsum(axis=1) <= k)
        if mask.any():
            yield pa.record_batch(
                [
                    query_id_grid[mask],
                    candidate_ids[rows[mask]],
                    *_score_columns(scores[mask]),
                ],
                schema=_RESULT_SCHEMA,
            )


def _score_columns(scores: np.ndarray) -> list:
    """Encode exact scores as the ``score, bits, bytes`` columns."""
    if scores.dtype != object:
        return [
            scores.astype(np.int64),
            np.zeros(len(scores), np.int64),
            pa.nulls(len(scores), pa.binary()),
        ]

    def encode_score(score: int) -> tuple:
        if -(2**63) <= score < 2**63:
            return score, 0, None
        bits = score.bit_length()
        return (
            None,
            bits if score > 0 else -bits,
            score.to_bytes(bits // 8 + 1, "big", signed=True),
        )

    return [list(column) for column in zip(*map(encode_score, scores))]


def _search_arbitrary_precision(
    queries: ColumnarVectors, group: slice, candidates: ColumnarVectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`branch_and_bound`, but score every pair using arbitrary-precision integers."""
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = sum(
        to_python_int(query[:, group]).T @ to_python_int(columns)
        for query, columns in zip(queries.steps, candidates.steps)
    )
    rows = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return rows, np.take_along_axis(scores, rows, 1)


def branch_and_bound(
    queries: ColumnarVectors, group: slice, candidates: ColumnarVectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate row indices and scores per query in ``group``; earlier rows win ties."""
    query_steps = queries.steps[:, :, group]
    query_remaining = queries.remaining[:, group, None]
    group_size = query_steps.shape[2]
    row_count = candidates.steps.shape[2]
    best_rows = np.empty((group_size, 0), int)
    best_scores = np.empty((group_size, 0), query_steps.dtype)
    tolerance = 1e-9 * queries.longest * candidates.longest
    start = 0
    while start < row_count:
        # Start with small batches, since nothing can be pruned until k scores are known.
        active_rows = np.arange(
            start, min(start + max(k, min(3 * start, _SLAB)), row_count)
        )
        start += len(active_rows)
        threshold = (
            best_scores[:, -1:] - tolerance if best_scores.shape[1] == k else -np.inf
        )
        scores = np.zeros((group_size, len(active_rows)), best_scores.dtype)
        for step, columns in enumerate(candidates.steps):
            scores += query_steps[step].T @ columns.take(active_rows, axis=1)
            upper_bounds = (
                query_remaining[step] * candidates.remaining[step, active_rows]
            )
            upper_bounds += scores
            keep_mask = (upper_bounds >= threshold).any(axis=0)
            if not keep_mask.all():
                active_rows = active_rows[keep_mask]
                scores = scores.compress(keep_mask, axis=1)
        rows = np.hstack([best_rows, np.broadcast_to(active_rows, scores.shape)])
        scores = np.hstack([best_scores, scores])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best_rows = np.take_along_axis(rows, order, 1)
        best_scores = np.take_along_axis(scores, order, 1)
    return best_rows, best_scores
