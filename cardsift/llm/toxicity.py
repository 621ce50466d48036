"""Toxicity scoring using a weighted clause grammar and a lexicon learned from labelled data.

Training finds the words and stems, in any language, that are far more frequent in toxic documents than in
others, and adds them to the insult lexicon. Logistic regression then maps a document's clause scores to a
probability. It is fitted on out-of-fold scores: each document is scored with a lexicon learned without it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cardsift.frames import materialize
from cardsift.llm.sampling import sample_by_hash
from cardsift.llm.simhash import shingle_hashes
from cardsift.llm.texts import apply_text_udf
from cardsift.llm.toxicity_grammar import (
    INSULT_WEIGHT,
    INSULTS,
    TOKEN,
    ClauseScorer,
    normalise_text,
)

# Logistic regression coefficients before training: the intercept, then the three ``evidence`` feature weights.
PRIOR_COEFFICIENTS = (-4.0, 1.0, 1.0, 0.5)

_FOLDS = 4
_STEM_LENGTHS = range(3, 13)
# Minimum lift over the baseline toxic odds, and minimum log-likelihood ratio, for a term to enter the lexicon.
_MIN_LIFT = 6.0
_MIN_LOG_LIKELIHOOD = 10.0


def evidence(text: str, scorer: ClauseScorer) -> list[float]:
    """Return log-scaled total, maximum and per-100-word clause scores. All are zero for a text with no abuse."""
    scores = scorer(text)
    total = sum(scores)
    per_hundred_words = 100 * total / (len(text.split()) + 10) if total else 0.0
    return [
        math.log1p(feature)
        for feature in (total, max(scores, default=0.0), per_hundred_words)
    ]


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and the logistic regression coefficients that map ``evidence`` to a probability."""

    insults: Mapping[str, float]
    curve: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def untrained(cls) -> "ToxicityModel":
        return cls(dict.fromkeys(INSULTS, INSULT_WEIGHT))


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with ``text``, ``toxic`` and ``fold``, counting near-duplicates once."""

    def get_min_max_hashes(text: str) -> tuple[int, int]:
        hashes = shingle_hashes(text.encode(), 5).view(np.int64)
        return (int(hashes.min()), int(hashes.max())) if len(hashes) else (0, 0)

    sampled_labels = sample_by_hash(labels, xxhash64("id", "toxic"), max_rows)
    sample = documents.join(broadcast(sampled_labels), "id").withColumn(
        "hashes", apply_text_udf(get_min_max_hashes, "low long, high long", col("text"))
    )
    sample = sample.select(
        "text", "toxic", "hashes.*", xxhash64("id", "text", "toxic").alias("lot")
    )
    sample = materialize(sample, "toxicity-sample")
    deduplicated = sample.select("toxic", "low", "high", "lot")
    for hash_column in ("low", "high"):
        row_number = F.row_number().over(
            Window.partitionBy("toxic", hash_column).orderBy("lot")
        )
        deduplicated = deduplicated.withColumn("place", row_number).filter(
            col("place") == 1
        )
    selected_keys = materialize(
        deduplicated.select("lot").orderBy("lot").limit(max_rows), "toxicity-lots"
    )
    return sample.join(broadcast(selected_keys), "lot", "left_semi").withColumn(
        "fold", pmod("low", lit(_FOLDS))
    )


def _term_counts(sample: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return counts by (fold, label) for candidate toxic words and stems, and the totals over all words.

    Each word is counted once per document.
    """
    cells = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    words = apply_text_udf(
        lambda text: list(set(TOKEN.findall(normalise_text(text)))),
        "array<string>",
        col("text"),
    )
    occurrences = sample.select(
        (2 * col("fold") + col("toxic")).alias("cell"), explode(words).alias("word")
    )
    counts = occurrences.groupBy("word").agg(
        *(count_if(col("cell") == n).alias(cell) for n, cell in enumerate(cells))
    )
    counts = materialize(counts, "toxicity-words")
    sums = [coalesce(F.sum(cell), lit(0)).alias(cell) for cell in cells]
    totals = np.array(counts.agg(*sums).first()).reshape(_FOLDS, 2)

    word = col("word")
    stems = [
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LENGTHS
    ]
    terms = counts.withColumn("term", explode(array(word, *stems))).filter(
        col("term").isNotNull()
    )
    clean_count, toxic_count = (sum(map(col, cells[label::2])) for label in (0, 1))
    baseline_odds = (totals[:, 1].sum() + 1) / (totals[:, 0].sum() + 1)
    candidate_terms = (
        terms.groupBy("term")
        .agg(*sums)
        .filter(
            (toxic_count >= 3)
            & (toxic_count >= clean_count * float(baseline_odds * _MIN_LIFT / 2))
        )
    )
    table = candidate_terms.toArrow()
    candidate_counts = np.column_stack(
        [table[cell].to_numpy() for cell in cells]
    ).reshape(-1, _FOLDS, 2)
    return dict(zip(table["term"].to_pylist(), candidate_counts)), totals


def _build_lexicon(
    counts: Mapping[str, np.ndarray], totals: np.ndarray, folds: list[int]
) -> dict[str, float]:
    """Build the insult lexicon from the given folds, weighting learned terms by their log lift.

    Terms are processed longest first, and a stem is evaluated only on occurrences not covered by a longer entry.
    """
    total_clean, total_toxic = totals[folds].sum(axis=0) + 1.0
    toxic_rate = total_toxic / (total_toxic + total_clean)
    baseline_odds = total_toxic / total_clean
    residual_counts = {term: count[folds].sum(axis=0) for term, count in counts.items()}
    insults = dict(ToxicityModel.untrained().insults)
    for term in sorted(counts, key=lambda term: (-len(term.rstrip("*")), term)):
        clean_count, toxic_count = observed = residual_counts[term]
        expected = (clean_count + toxic_count) * (1 - toxic_rate), (
            clean_count + toxic_count
        ) * toxic_rate
        log_likelihood = sum(
            obs * math.log(obs / exp) for obs, exp in zip(observed, expected) if obs > 0
        )
        lift = toxic_count / (max(clean_count, 0) + 0.5) / baseline_odds
        if lift >= _MIN_LIFT and log_likelihood >= _MIN_LOG_LIKELIHOOD:
            insults[term] = max(math.log(lift), insults.get(term, 0.0))
            stems = {f"{term.rstrip('*')[:size]}*" for size in _STEM_LENGTHS} - {term}
            for stem in filter(residual_counts.__contains__, stems):
                residual_counts[stem] = residual_counts[stem] - observed
    return insults


def _fit_logistic_regression(rows: list[Row]) -> tuple[float, ...]:
    """Fit a logistic regression, regularised towards the prior coefficients.

    Feature weights are constrained to be non-negative, so more abuse never lowers the score.
    """
    features = np.array([[1.0, *row.evidence] for row in rows]).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    labels = np.array([row.toxic for row in rows])
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(300):
        for index, values in enumerate(features.T):
            probs = _sigmoid(features @ coefficients)
            gradient = values @ (probs - labels) + coefficients[index] - prior[index]
            coefficients[index] -= np.clip(
                gradient / (values**2 @ (probs * (1 - probs)) + 1), -0.5, 0.5
            )
            coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.tolist())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_rows`` labelled documents, sampled by a hash of the id and label.

    Only the sample size limits the lexicon: every term that meets the thresholds is included.
    Rows with a null id or a label other than 0 or 1 are dropped. Duplicates and near-duplicates count once.
    If either class is missing, the untrained model is returned, which supports English only.
    """
    documents = documents.select(
        documents[id_column].alias("id"), documents[text_column].alias("text")
    )
    labels = labels.select(
        labels[id_column].alias("id"),
        labels[label_column].try_cast("double").alias("toxic"),
    )
    labels = labels.filter(col("toxic").isin(0, 1)).withColumn(
        "toxic", col("toxic").cast("int")
    )
    sample = _labelled_sample(documents, labels, max_rows)
    counts, totals = _term_counts(sample)
    if not totals.sum(axis=0).all():
        return ToxicityModel.untrained()
    folds = list(range(_FOLDS))
    scorers = [
        ClauseScorer(
            _build_lexicon(counts, totals, [other for other in folds if other != fold])
        )
        for fold in folds
    ]
    out_of_fold_features = apply_text_udf(
        lambda text, fold: evidence(text, scorers[fold]),
        "array<double>",
        col("text"),
        col("fold"),
    )
    training_rows = (
        sample.select("toxic", out_of_fold_features.alias("evidence"))
        .limit(max_rows)
        .collect()
    )
    return ToxicityModel(
        _build_lexicon(counts, totals, folds),
        _fit_logistic_regression(sorted(training_rows)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text is toxic, based only on the full text.

    Texts with no matching clause, including null and empty ones, all get the lowest score. Rows are scored
    independently, so duplicates are preserved and empty input gives an empty result. Other columns are
    preserved, but an existing ``toxicity`` column is overwritten.
    """
    scorer, (intercept, *weights) = ClauseScorer(model.insults), model.curve

    def predict_probability(text: str) -> float:
        return float(
            _sigmoid(
                intercept
                + sum(
                    weight * feature
                    for weight, feature in zip(weights, evidence(text, scorer))
                )
            )
        )

    return documents.withColumn(
        "toxicity",
        apply_text_udf(predict_probability, "double", documents[text_column]),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns regardless of their names.

    Texts are scored without truncation, and null and empty ones get the lowest score. Duplicate rows are all
    kept or all dropped, and empty input gives an empty result.
    """
    wrapped_docs = documents.select(
        documents[text_column].alias("text"), struct("*").alias("row")
    )
    return (
        score_toxicity(wrapped_docs, model)
        .filter(col("toxicity") < threshold)
        .select("row.*")
    )
