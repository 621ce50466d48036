"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target word count, so the expected number of copies of each document is ``target / source_size``.
A cumulative sum of these expectations is computed per source and shifted by one random offset, and a document is
emitted once for every integer that its interval of the sum crosses. Documents are sorted by size, so long
and short ones are sampled evenly and a source deviates from its target by less than the size of its
longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cardsift.frames import materialize
from cardsift.llm.ordering import with_exclusive_prefix_sum

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are summed in fixed point, in units of 1 / _COPY_SCALE, so sums are exact in any order.
_COPY_SCALE = 10**12


@dataclass(frozen=True)
class MixingConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count; the excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "give at least one weight, and no negative weight, volume or number of epochs"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        return lit([float(weight) for weight in self.weights])[
            (source_index % len(self.weights)).cast("int")
        ]


def _words_per_weight(sources: DataFrame, config: MixingConfig) -> float:
    """Solve for the words per unit weight at which the capped targets sum to the budget, or all are capped."""
    size = col("source_size")
    weight = col("weight")
    scale, prev_capped_words = 0.0, None
    while True:
        is_capped = (weight > 0) & (size * config.max_epochs <= weight * scale)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(28,12)")),
        ).first()
        if not uncapped_weight or capped_words == prev_capped_words:
            return scale
        prev_capped_words = capped_words
        scale = max(
            scale,
            (total_words * config.volume - capped_words * config.max_epochs)
            / float(uncapped_weight),
        )


def _source_targets(units: DataFrame, config: MixingConfig) -> DataFrame:
    """Return ``source_no``, ``source_size`` and ``target`` per ``source``, whose cardinality may be very high."""
    sizes = units.groupBy(col("key.source").alias("source")).agg(
        F.sum("words").alias("source_size")
    )
    sizes = sizes.withColumns({"all": lit(0), "one": lit(1)})
    numbered = with_exclusive_prefix_sum(
        sizes, "all", [col("source").asc_nulls_last()], "one", "source_no"
    )
    weight = config.weight(col("source"), col("source_no"))
    sources = materialize(
        numbered.select("source", "source_no", "source_size", weight.alias("weight")),
        "sources",
    )
    target = least(
        col("source_size") * float(config.max_epochs),
        col("weight") * _words_per_weight(sources, config),
    )
    return sources.withColumn("target", target)


def _unit_key(
    documents: DataFrame, id_column: str, text_column: str, source_column: str
) -> Column:
    return struct(
        documents[id_column].alias("id"),
        documents[source_column].cast("string").alias("source"),
        xxhash64(documents[text_column]).alias("text_hash"),
    )


def _sample_copy_counts(
    documents: DataFrame,
    config: MixingConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Return the sampled number of ``copies`` and the number of input ``rows`` for each distinct ``key``."""
    document_sizes = documents.select(
        _unit_key(documents, id_column, text_column, source_column).alias("key"),
        coalesce(regexp_count(documents[text_column], lit(WORD)), lit(0))
        .cast("long")
        .alias("size"),
    )
    units = document_sizes.groupBy("key", "size").agg(
        count("*").alias("rows"), F.sum("size").alias("words")
    )
    units = materialize(units, "document-sizes")
    targets = _source_targets(units, config)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_copies = units.join(
        targets, units["key.source"].eqNullSafe(targets["source"])
    ).withColumns(
        {
            "expected": (sampling_rate * _COPY_SCALE).cast("decimal(20,0)"),
            "lot": xxhash64(lit(config.seed), "key"),
        }
    )
    prefix_sums = with_exclusive_prefix_sum(
        expected_copies, "source_no", ["words", "lot", "key"], "expected", "before"
    )
    offset = pmod(xxhash64(lit(config.seed), "source"), lit(_COPY_SCALE))
    return prefix_sums.withColumn("start", col("before") + offset).withColumn(
        "copies",
        expr(f"(start + expected) DIV {_COPY_SCALE} - start DIV {_COPY_SCALE}"),
    )


def _repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.select("*", explode(array_repeat(lit(0), col(count_column).cast("int"))))


def build_mixing_plan(
    documents: DataFrame,
    config: MixingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``source``, ``copies``.

    The plan is deterministic for the same rows and seed, regardless of partitioning; size ties are broken by a
    seeded hash. Null and blank texts have size 0, long texts are counted in full, and null is a regular source.
    Sources with no words are not sampled. Rows with the same id, source and text are sampled as one unit, but each
    gets its own output row; null ids are allowed. Other columns are ignored, and empty input gives empty output.
    """
    return _repeat_rows(
        _sample_copy_counts(documents, config, id_column, text_column, source_column),
        "rows",
    ).select(
        col("key.id").alias(id_column),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    config: MixingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the documents with all their columns, each repeated as many times as ``build_mixing_plan`` specifies.

    Texts are shuffled once, before they are replicated. Nulls, long texts, duplicate rows and empty input are
    handled as in the plan, and the other columns may have any names.
    """
    sampled = _sample_copy_counts(
        documents, config, id_column, text_column, source_column
    ).filter(col("copies") > 0)
    key = _unit_key(documents, id_column, text_column, source_column)
    keyed_rows = documents.select(key.alias("key"), struct("*").alias("row"))
    return _repeat_rows(
        keyed_rows.join(sampled.select("key", "copies").hint("shuffle_hash"), "key"),
        "copies",
    ).select("row.*")
