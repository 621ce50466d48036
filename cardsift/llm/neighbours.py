"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Candidates and queries get a key on each curve and are range-partitioned by that key to compute their
positions. Each query is compared with the candidates in a window around its position on every curve, and the
results are merged and ranked by exact inner product. An extra coordinate for the norm reduces maximum inner
product search to nearest neighbour search (Neyshabur and Srebro, 2015). The number of curves and the window size
are tuned on a sample of queries by choosing the cheapest combination that reaches the target recall.
Clustered embeddings need narrow windows, while unstructured vectors need wide ones.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from cardsift.frames import materialize, union_all
from cardsift.llm.buckets import rebatch_by_key, with_block_count
from cardsift.llm.hilbert import Curve, fit_curves
from cardsift.llm.joins import join_lookup
from cardsift.llm.ordering import with_exclusive_prefix_sum
from cardsift.llm.sampling import sample_by_hash
from cardsift.llm.vectors import (
    l2_normalise,
    to_matrix,
    sample_vectors,
    is_valid_vector,
    distinct_dimensions,
)

log = logging.getLogger(__name__)

_TOP_K_SCHEMA = "probe long, ids array<long>, scores array<double>"
_NORM_TOLERANCE = 0.05
_PAGE_VALUES = 1 << 22
_SCORES_PER_BATCH = 1 << 21


def _select_top_k(
    probe_ids: np.ndarray,
    probe_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    top_k: int,
) -> pa.RecordBatch:
    """Return the ``top_k`` distinct ids per probe. ``probe_idx`` maps each score to its index in ``probe_ids``."""
    order = np.lexsort((-scores, ids, probe_idx))
    order = order[
        np.append(True, (np.diff(probe_idx[order]) != 0) | (np.diff(ids[order]) != 0))
    ]
    order = order[np.lexsort((ids[order], -scores[order], probe_idx[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(probe_idx[order], probe_idx[order])
        < top_k
    ]
    offsets = np.searchsorted(probe_idx[order], np.arange(len(probe_ids) + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (ids, scores)
    ]
    return pa.record_batch([probe_ids, *list_arrays], ["probe", "ids", "scores"])


def _search_block(
    probe_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    top_k: int,
) -> Iterator[pa.RecordBatch]:
    """Run a brute-force top-k search of one block of candidates for every query.

    A matrix product prefilters the candidates. The remaining pairs are rescored component by component, so
    that a pair gets the same score in every block and identical vectors tie exactly.
    """
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    max_abs = np.abs(candidates).max()
    for start in range(0, len(probe_ids), batch_size):
        query_batch = queries[start : start + batch_size]
        approx = np.nan_to_num(query_batch @ candidates.T, copy=False)
        kth = max(len(ids) - top_k, 0)
        tolerance = 1e-12 * max_abs * np.abs(query_batch).sum(axis=1)
        probe_idx, candidate_idx = np.nonzero(
            approx >= (np.partition(approx, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
        scores = np.zeros(len(probe_idx))
        for query_axis, candidate_axis in zip(query_batch.T, candidates.T):
            scores += query_axis[probe_idx] * candidate_axis[candidate_idx]
        yield _select_top_k(
            probe_ids[start : start + batch_size],
            probe_idx,
            ids[candidate_idx],
            scores,
            top_k,
        )


def _merge_top_k_batches(
    batches: Iterable[pa.RecordBatch], top_k: int
) -> pa.RecordBatch:
    combined = pa.concat_batches(list(batches))
    probe_ids, inverse = np.unique(combined["probe"].to_numpy(), return_inverse=True)
    probe_idx = np.repeat(inverse, combined["ids"].value_lengths().to_numpy())
    return _select_top_k(
        probe_ids,
        probe_idx,
        combined["ids"].flatten().to_numpy(),
        combined["scores"].flatten().to_numpy(),
        top_k,
    )


def _merge_top_k(
    partial_results: DataFrame, top_k: int, partition_keys: Sequence[str] = ("probe",)
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _merge_top_k_batches([batch], top_k)
            for batch in rebatch_by_key(batches, "probe")
        )

    return (
        partial_results.repartition(*partition_keys)
        .sortWithinPartitions("probe")
        .mapInArrow(merge_partition, _TOP_K_SCHEMA)
    )


def _exact_neighbours(
    probe_sample: pa.Table, candidates: DataFrame, dimensions: int, top_k: int
) -> DataFrame:
    """Compute the exact top-k neighbours of a small sample of probes in a single scan of the candidates."""
    probe_ids = probe_sample["id"].to_numpy()
    queries = to_matrix(probe_sample["vector"].combine_chunks(), dimensions)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_top_k: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            hits = _search_block(
                probe_ids,
                queries,
                batch["id"].to_numpy(),
                to_matrix(batch["vector"], dimensions),
                top_k,
            )
            running_top_k = [_merge_top_k_batches([*running_top_k, *hits], top_k)]
        yield from running_top_k

    # Merge in two stages, salted by "lane", so that no single task receives the results of every partition.
    partial_results = (
        candidates.select("id", "vector")
        .mapInArrow(scan_partition, _TOP_K_SCHEMA)
        .withColumn("lane", spark_partition_id() % 64)
    )
    return _merge_top_k(_merge_top_k(partial_results, top_k, ("probe", "lane")), top_k)


def _log_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, initial=0)
    return np.log(max_abs) + np.log(np.linalg.norm(vectors / max_abs[:, None], axis=1))


def _project_to_sphere(
    vectors: np.ndarray, is_candidate: np.ndarray | int, log_radius: float
) -> np.ndarray:
    """Project onto a unit sphere with one extra dimension: queries on the equator, low-norm candidates near the pole."""
    scaled_norms = np.exp(
        np.minimum(_log_norms(vectors) - log_radius, 0) * is_candidate
    )[:, None]
    return np.hstack(
        [l2_normalise(vectors) * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    )


@dataclass(frozen=True)
class _Curves:
    """Hilbert curves over the normalised vectors and, if norms vary, an equal number with an extra axis for the norm."""

    by_direction: list[Curve]
    by_norm: list[Curve]
    log_radius: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, curve_dimensions: int, seed: int
    ) -> "_Curves":
        by_direction = fit_curves(
            l2_normalise(sample), num_curves, curve_dimensions, seed
        )
        log_norms = _log_norms(sample)
        if not len(sample) or log_norms.std() <= _NORM_TOLERANCE:
            return cls(by_direction, [])
        projected = _project_to_sphere(sample, 1, log_norms.max())
        return cls(
            by_direction,
            fit_curves(projected, num_curves, curve_dimensions, seed, sample.shape[1]),
            log_norms.max(),
        )

    def __len__(self) -> int:
        return len(self.by_direction) + len(self.by_norm)

    def keys(self, vectors: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        normalised = l2_normalise(vectors)
        projected = (
            _project_to_sphere(vectors, is_candidate, self.log_radius)
            if self.by_norm
            else None
        )
        keys = [curve.keys(normalised) for curve in self.by_direction] + [
            curve.keys(projected) for curve in self.by_norm
        ]
        return np.column_stack(keys)


def _positions(points: DataFrame, curves: _Curves, dimensions: int) -> DataFrame:
    """Compute each point's ``position`` on each ``curve``, defined as the number of preceding candidates."""

    @arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array, is_candidate: pa.Array) -> pa.Array:
        key_matrix = curves.keys(
            to_matrix(vectors, dimensions), is_candidate.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(key_matrix) + 1) * len(curves), key_matrix.ravel()
        )

    curve_keys = posexplode(compute_curve_keys("vector", "is_candidate")).alias(
        "curve", "key"
    )
    keyed = points.select("point", "id", "is_candidate", curve_keys)
    positions = with_exclusive_prefix_sum(
        keyed, "curve", ["key", "id", "is_candidate"], "is_candidate", "position"
    )
    return materialize(positions.drop("key"), "curve-positions")


class _SearchPlan(NamedTuple):
    """The ``curves`` to search and the ``window`` size, in positions on each side of a query."""

    curves: range
    window: int

    def candidates(self, num_candidates: int) -> int:
        return len(self.curves) * min(2 * self.window + 1, num_candidates)


def _candidate_search_plans(
    ground_truth: DataFrame,
    positions: DataFrame,
    recall: float,
    curve_sets: Sequence[range],
) -> list[_SearchPlan]:
    """Return one plan per curve set, with the window needed to reach ``recall`` on the ground-truth pairs."""
    is_candidate = col("is_candidate") == 1
    probe_positions = positions.filter(~is_candidate).select(
        col("id").alias("probe"), "curve", col("position").alias("centre")
    )
    pairs = probe_positions.join(
        broadcast(ground_truth.select("probe", explode("ids").alias("id"))), "probe"
    )
    pair_positions = positions.filter(is_candidate).join(
        broadcast(pairs), ["id", "curve"]
    )
    distance = F.abs(col("position") - col("centre"))
    min_distances = (
        F.min(when(col("curve").isin(*curves), distance)) for curves in curve_sets
    )
    pair_distances = pair_positions.groupBy("probe", "id").agg(
        array(*min_distances).alias("gaps")
    )
    windows = pair_distances.agg(
        *(percentile(col("gaps")[i], recall) for i in range(len(curve_sets)))
    ).first()
    return [
        _SearchPlan(curves, math.ceil(window or 0))
        for curves, window in zip(curve_sets, windows)
    ]


def _select_cheapest_plan(
    plans: Sequence[_SearchPlan], num_candidates: int
) -> _SearchPlan:
    """Select the plan with the fewest curves within 10% of the lowest cost, since each curve shuffles all vectors."""
    min_cost = min(plan.candidates(num_candidates) for plan in plans)
    near_optimal = (
        plan for plan in plans if plan.candidates(num_candidates) <= 1.1 * min_cost
    )
    return min(near_optimal, key=lambda plan: (len(plan.curves), plan.window))


def _search_windows(
    curve_points: DataFrame,
    window: int,
    num_candidates: int,
    dimensions: int,
    top_k: int,
) -> DataFrame:
    """Partition the curves into pages and search each page for the probes whose windows overlap it."""
    page_rows = max(min(max(window // 2, 256), _PAGE_VALUES // dimensions), 1)
    radius = lit(window) * (1 - col("is_candidate"))
    window_start = greatest(col("position") - radius, lit(0))
    window_end = least(col("position") + radius, lit(num_candidates - 1))
    paged = curve_points.withColumn(
        "page",
        explode(
            sequence(floor(window_start / page_rows), floor(window_end / page_rows))
        ),
    )
    paged = paged.select(
        xxhash64("curve", "page").alias("bucket"), "is_candidate", "id", "vector"
    )
    # Salt hot pages to limit skew: replicate their candidates and hash each probe to one replica.
    paged = with_block_count(
        paged, paged.filter(col("is_candidate") == 0), 4 * page_rows
    )
    all_salts = sequence(lit(0), col("blocks") - 1)
    probe_salt = array(pmod(xxhash64("id"), col("blocks")))
    paged = paged.withColumn(
        "copy", explode(when(col("is_candidate") == 1, all_salts).otherwise(probe_salt))
    )
    paged = paged.select(
        xxhash64("bucket", "copy").alias("page"), "is_candidate", "id", "vector"
    )

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            page = batch["page"].to_numpy()
            is_candidate = batch["is_candidate"].to_numpy()
            starts = np.flatnonzero(
                np.append(True, (np.diff(page) != 0) | (np.diff(is_candidate) != 0))
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield (page[start], is_candidate[start]), batch.slice(
                    start, end - start
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = candidates = None
        for (_, is_candidate), chunks in groupby(
            split_by_key(batches), key=lambda item: item[0]
        ):
            if is_candidate:
                page = pa.concat_batches([chunk for _, chunk in chunks])
                ids = page["id"].to_numpy()
                candidates = to_matrix(page["vector"], dimensions)
            else:
                for _, chunk in chunks:
                    yield from _search_block(
                        chunk["id"].to_numpy(),
                        to_matrix(chunk["vector"], dimensions),
                        ids,
                        candidates,
                        top_k,
                    )

    return (
        paged.repartition("page")
        .sortWithinPartitions("page", desc("is_candidate"))
        .mapInArrow(search_partition, _TOP_K_SCHEMA)
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    num_curves: int = 6,
    curve_dimensions: int = 8,
    sample_rows: int = 5000,
    sample_queries: int = 200,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` by inner product as ``query_id``, ``rank``, the candidate id and ``score``.

    Ids are integers, and a candidate with the same id as the query is excluded. Scores are exact in double precision,
    and ties are broken by the smaller id. A query returns all candidates if there are fewer than ``k``. The curves are
    fitted on at most ``sample_rows`` candidates. The number of curves searched (up to ``num_curves``) and the window
    size are tuned to reach ``recall`` on at most ``sample_queries`` queries, and are logged with their cost. Every
    candidate is indexed, except duplicates of a vector beyond its ``k + 1`` smallest ids, which no query could return.

    Rows are dropped if the id or the vector is null, or if the vector is zero or contains a null or non-finite
    component. A query is ranked against candidates of the same dimensionality, and each dimensionality has its own
    curves. Rows are deduplicated. An id with several vectors uses its best score as a candidate and gets one ranking
    per vector as a query. Other columns are ignored. The result is empty if there are no queries or no candidates.
    """
    if k < 1 or num_curves < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and curves must be positive, and recall must lie between 0 and 1"
        )
    top_k = k + 1

    def select_valid_rows(df: DataFrame) -> DataFrame:
        df = df.select(
            df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
        )
        return df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))

    valid_queries = select_valid_rows(queries)
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidate_pool = (
        select_valid_rows(candidates)
        .withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= top_k)
        .drop("copy_no")
        .distinct()
    )
    # Queries with identical vectors share one probe, which fetches one extra result to allow for a self-match.
    probes = (
        valid_queries.select("vector").distinct().withColumn("id", xxhash64("vector"))
    )
    points = candidate_pool.withColumn("is_candidate", lit(1)).unionByName(
        probes.withColumn("is_candidate", lit(0))
    )
    points = materialize(
        points.withColumn("point", monotonically_increasing_id()), "points"
    )
    is_candidate = col("is_candidate") == 1

    def search_by_dimensions(dimensions: int) -> DataFrame:
        indexed = points.filter(size("vector") == dimensions)
        candidate_pool = indexed.filter(is_candidate)
        probes = indexed.filter(~is_candidate)
        sample = sample_vectors(candidate_pool, dimensions, sample_rows, seed)
        fitted_curves = _Curves.fit(sample, num_curves, curve_dimensions, seed)
        positions = _positions(indexed, fitted_curves, dimensions)
        probe_sample = sample_by_hash(
            probes.select("id", "vector"), col("id"), sample_queries
        ).toArrow()
        num_candidates = candidate_pool.count() if len(probe_sample) else 0
        plan = _SearchPlan(range(0), 0)
        if num_candidates:
            curve_counts = range(min(2, num_curves), num_curves + 1)
            curve_sets = [
                range(start, start + count)
                for start in range(0, len(fitted_curves), num_curves)
                for count in curve_counts
            ]
            plans = _candidate_search_plans(
                _exact_neighbours(probe_sample, candidate_pool, dimensions, top_k),
                positions,
                recall,
                curve_sets,
            )
            plan = _select_cheapest_plan(plans, num_candidates)
            cost = plan.candidates(num_candidates)
            log.info(
                "curves %s, window %d: %d of %d candidates a query for recall %s",
                *plan,
                cost,
                num_candidates,
                recall
            )
        curve_points = positions.filter(col("curve").isin(*plan.curves)).join(
            indexed.select("point", "vector"), "point"
        )
        return _merge_top_k(
            _search_windows(
                curve_points, max(plan.window, top_k), num_candidates, dimensions, top_k
            ),
            top_k,
        )

    probe_results = union_all(
        map(search_by_dimensions, distinct_dimensions(points.filter(~is_candidate)))
    )

    query_probes = materialize(
        valid_queries.select("id", xxhash64("vector").alias("probe")).distinct(),
        "queries",
    )
    probe_results = materialize(
        probe_results.join(query_probes.groupBy("probe").count(), "probe"), "shortlists"
    )
    non_self_hits = F.filter(
        arrays_zip("ids", "scores"), lambda hit: hit["ids"] != col("id")
    )
    query_results = join_lookup(query_probes, probe_results, "probe", "count")
    return query_results.select(
        "id", posexplode(F.slice(non_self_hits, 1, k)).alias("place", "hit")
    ).select(
        col("id").alias("query_id"),
        (col("place") + 1).alias("rank"),
        col("hit.ids").alias(id_column),
        col("hit.scores").alias("score"),
    )
