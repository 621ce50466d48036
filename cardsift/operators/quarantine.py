"""Fault-tolerant scoring with a custom scorer that may raise without identifying the bad record.

A failing batch is bisected until each bad record is isolated: f bad records out of n cost about
2 f log2(n / f) extra calls, and a clean batch costs none. The failure count cannot distinguish bad records from a
broken scorer, since a batch may contain only bad records. After each isolated failure, the scorer is therefore
checked against a *probe*, a known-good record. If that also fails, the job fails.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.numbers import array_of
from cardsift.operators.scoring import Scorer, as_matrix, broadcast_resource
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS


class InvalidScorerError(RuntimeError):
    """Raised when a failure is caused by the scorer itself rather than by individual records."""


@dataclass(frozen=True)
class GuardedScorer:
    """A ``score_with_custom`` scorer plus a ``probe`` record it must be able to score (all ones by default)."""

    scorer: Scorer
    schema: str
    resource: Any = None
    probe: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(FEATURE_KEYS, 1.0)
    )


@dataclass(frozen=True)
class _BisectingScorer:
    call: Callable[[pd.DataFrame], pd.DataFrame]
    schema: pa.Schema
    probe: np.ndarray

    def _scores(self, values: np.ndarray) -> pd.DataFrame:
        return self.call(pd.DataFrame(values, columns=FEATURE_KEYS, copy=True))

    def _attempt(self, values: np.ndarray) -> pa.Table | str:
        """Return the scores or the error message. Keeping the exception would pin every caller's records in memory."""
        try:
            scores = self._scores(values)
        except Exception as error:
            return str(error) or type(error).__name__
        return self._as_table(scores, values)

    def _as_table(self, scores: pd.DataFrame, values: np.ndarray) -> pa.Table:
        if not isinstance(scores, pd.DataFrame) or len(scores) != len(values):
            raise InvalidScorerError(
                f"the scorer must return a DataFrame with a row for each of its {len(values)} records"
            )
        return pa.table(
            [pa.array(scores[column.name], column.type) for column in self.schema],
            self.schema,
        )

    def _try_probe(self) -> None:
        try:
            scores = self._scores(self.probe)
        except Exception as error:
            raise InvalidScorerError(
                f"the scorer also fails on the probe record: {error}"
            ) from error
        self._as_table(scores, self.probe)

    def _isolate(
        self, values: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Table | str]]:
        result = self._attempt(values[indices])
        if isinstance(result, str) and len(indices) > 1:
            for half in np.array_split(indices, 2):
                yield from self._isolate(values, half)
            return
        if isinstance(result, str):
            self._try_probe()
        yield indices, result

    def outcomes(self, values: np.ndarray) -> pa.StructArray:
        """Return the scores or ``error_text`` for each feature row. Both are null for unscorable rows."""
        scorable = np.flatnonzero(np.isfinite(values).all(axis=1))
        tables = [self.schema.empty_table()]
        is_scored = np.zeros(len(values), bool)
        errors = [None] * len(values)
        for indices, result in self._isolate(values, scorable) if len(scorable) else ():
            if isinstance(result, str):
                errors[indices[0]] = result
            else:
                tables.append(result)
                is_scored[indices] = True
        table = pa.concat_tables(tables).take(
            pa.array(np.cumsum(is_scored) - 1, mask=~is_scored)
        )
        return (
            table.append_column("error_text", pa.array(errors, pa.string()))
            .to_struct_array()
            .combine_chunks()
        )


def score_guarded(df: DataFrame, guarded_scorer: GuardedScorer) -> DataFrame:
    """Add the scorer's output columns and ``error_text``, the error raised when scoring that row on its own.

    No rows are dropped. Scores are null if scoring failed or a feature is not finite. A failure never affects
    other rows, regardless of batch boundaries.
    """
    scorer = guarded_scorer.scorer
    load_resource = broadcast_resource(df.sparkSession, guarded_scorer.resource)
    schema = to_arrow_schema(StructType.fromDDL(guarded_scorer.schema))
    probe = np.array([[guarded_scorer.probe[key] for key in FEATURE_KEYS]], float)

    @arrow_udf(f"{guarded_scorer.schema}, error_text string")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resource = load_resource()
        bisecting_scorer = _BisectingScorer(
            lambda features: scorer(features, resource), schema, probe
        )
        for features in batches:
            yield bisecting_scorer.outcomes(as_matrix(features, len(FEATURE_COLUMNS)))

    scored_df = df.withColumn(
        "outcome", score.asNondeterministic()(array_of(FEATURE_COLUMNS))
    )
    return scored_df.select(*df.columns, "outcome.*")
