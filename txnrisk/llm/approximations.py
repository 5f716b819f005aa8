"""Vector-approximation file (VA-file) pages and a candidate scan based on inner-product bounds.

Each page is quantized on its own uniform grid between the per-dimension minimum and maximum, so the file is
written in a single pass and an outlier only reduces the precision of its own page.
"""

import numpy as np
import pyarrow as pa

from txnrisk.llm.texts import concat_ranges

PAGE_SCHEMA = "ids array<bigint>, first_centre array<double>, step array<double>, radius array<double>, cells binary"
CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, at_most double"

_SCORE_BOUNDS_DTYPE = np.dtype(
    [
        ("query", np.int64),
        ("vec_id", np.int64),
        ("at_least", np.float64),
        ("at_most", np.float64),
    ]
)


def quantize_vectors(
    batch: pa.RecordBatch, bits: int, is_integer: bool
) -> pa.RecordBatch:
    """Quantize ``vec_id`` and ``vector`` rows into one page. With ``is_integer``, cells have tight integer bounds."""
    values = _to_padded_matrix(batch["vector"])
    min_values = values.min(axis=0)
    value_range = np.ptp(values, axis=0)
    n_cells = 1 << bits
    step = np.ceil((value_range + 1) / n_cells) if is_integer else value_range / n_cells
    radius = (step - 1) / 2 if is_integer else step / 2
    cells = np.minimum(
        (values - min_values) // np.where(step > 0, step, 1), n_cells - 1
    ).astype(np.uint8)
    packed = np.packbits(
        np.unpackbits(cells.reshape(-1, 1), axis=1, count=bits, bitorder="little")
    )
    grid = {"first_centre": min_values + radius, "step": step, "radius": radius}
    grid_columns = {
        name: pa.array([dim_values], pa.list_(pa.float64()))
        for name, dim_values in grid.items()
    }
    return pa.record_batch(
        {
            "ids": [batch["vec_id"].to_numpy()],
            **grid_columns,
            "cells": [packed.tobytes()],
        }
    )


def scan_candidates(
    queries: pa.Table,
    pages: pa.Table,
    k: int,
    bits: int,
    is_integer: bool,
    exclude_own_id: bool,
) -> pa.Table:
    """Return each query's top-``k`` candidates from the given pages, with an upper bound on each score."""
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _to_padded_matrix(queries["query"].combine_chunks())
    candidates = np.zeros(0, _SCORE_BOUNDS_DTYPE)
    thresholds = np.full(len(query_ids), -np.inf)
    for page in pages.to_struct_array() if len(query_ids) and pages.num_rows else ():
        vec_ids = page["ids"].values.to_numpy()
        lower_bounds, upper_bounds = _score_bounds(
            query_vectors, page, bits, is_integer
        )
        if len(vec_ids) > k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -k - 1, axis=1)[:, -k - 1]
            )
        query_idx, vec_idx = np.nonzero(upper_bounds >= thresholds[:, None])
        page_candidates = np.rec.fromarrays(
            [
                query_idx,
                vec_ids[vec_idx],
                lower_bounds[query_idx, vec_idx],
                upper_bounds[query_idx, vec_idx],
            ],
            dtype=_SCORE_BOUNDS_DTYPE,
        )
        page_candidates = (
            page_candidates[query_ids[query_idx] != vec_ids[vec_idx]]
            if exclude_own_id
            else page_candidates
        )
        candidates, thresholds = _prune_candidates(
            np.concatenate([candidates, page_candidates]), k, len(query_ids)
        )
    return pa.table(
        {
            "query_id": query_ids[candidates["query"]],
            "vec_id": candidates["vec_id"],
            "at_most": candidates["at_most"],
        }
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_bounds(
    queries: np.ndarray, page: pa.StructScalar, bits: int, is_integer: bool
) -> tuple[np.ndarray, np.ndarray]:
    first_centre, step, radius = (
        page[name].values.to_numpy() for name in ("first_centre", "step", "radius")
    )
    shape = (len(page["ids"]), len(step), bits)
    shared_dims = min(len(step), queries.shape[1])
    unpacked = np.unpackbits(
        np.frombuffer(page["cells"].as_py(), np.uint8), count=np.prod(shape)
    ).reshape(shape)
    centres = first_centre + step * (unpacked @ (1 << np.arange(bits)).astype(np.uint8))
    # Pad the radius beyond the worst-case floating-point error in the grid and sums so the bounds always hold.
    rounding_error = (
        (len(step) + 8)
        * 4
        * np.finfo(np.float64).eps
        * (np.abs(centres).max(axis=0) + radius)
    )
    estimates = queries[:, :shared_dims] @ centres[:, :shared_dims].T
    margins = (
        np.abs(queries[:, :shared_dims]) @ (radius + rounding_error)[:shared_dims, None]
    )
    lower_bounds = estimates - margins
    upper_bounds = estimates + margins
    return (
        (np.ceil(lower_bounds), np.floor(upper_bounds))
        if is_integer
        else (lower_bounds, upper_bounds)
    )


def _prune_candidates(
    candidates: np.ndarray, k: int, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidates that cannot reach the top ``k``, breaking ties by ID; also return each query's kth-best lower bound."""
    candidates = candidates[
        np.lexsort([candidates["vec_id"], -candidates["at_least"], candidates["query"]])
    ]
    counts = np.bincount(candidates["query"], minlength=n_queries)
    kth_best = candidates[concat_ranges(np.ones_like(counts), counts) == k]
    thresholds = np.full(n_queries, -np.inf)
    kth_ids = np.zeros(n_queries, np.int64)
    thresholds[kth_best["query"]], kth_ids[kth_best["query"]] = (
        kth_best["at_least"],
        kth_best["vec_id"],
    )
    threshold = thresholds[candidates["query"]]
    wins_tie = candidates["vec_id"] <= kth_ids[candidates["query"]]
    return (
        candidates[
            (candidates["at_most"] > threshold)
            | ((candidates["at_most"] == threshold) & wins_tie)
        ],
        thresholds,
    )
