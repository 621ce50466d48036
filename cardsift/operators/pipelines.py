"""Fit and apply MLlib pipelines with arbitrary stages.

Feature columns are named after their message keys, ``V1`` .. ``V28`` and ``Amount``. The target column is ``label``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Bucketizer,
    ElementwiseProduct,
    RFormulaModel,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexerModel,
    VectorSizeHint,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, get, inline, lit, struct
from pyspark.sql.types import BooleanType, NumericType

from cardsift.frames import create_local_df
from cardsift.functions.columns import quoted
from cardsift.functions.numbers import finite_sql, is_scorable
from cardsift.operators.forest import InvalidModelError
from cardsift.operators.training import (
    BINARY_LABEL,
    TRANSACTION_FEATURES,
    TrainingConfig,
    random_forest,
)
from cardsift.schema import (
    FEATURE_KEYS,
    FEATURE_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    IDENTITY_SCHEMA,
)

Stage = Estimator | Transformer

_FEATURE_ALIASES = [
    f"{column} AS {key}" for key, column in TRANSACTION_FEATURES.items()
]
# Stages that support handleInvalid="skip".
_SKIP_CAPABLE_STAGES = (
    Bucketizer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexerModel,
    VectorSizeHint,
)
# An indexer's string representation of class 1, for each label data type.
_FRAUD_LABELS = ("1", "1.0", "true")


def as_examples(usable_df: DataFrame) -> DataFrame:
    """Convert typed rows to the feature and label columns a pipeline trains on."""
    return usable_df.selectExpr(
        *_FEATURE_ALIASES, "CAST(tx_class AS DOUBLE) AS label"
    ).withMetadata("label", BINARY_LABEL)


def _leaves(stage: Stage) -> Iterator[Stage]:
    """Yield the leaf stages, flattening nested pipelines and resolving tuned models to their ``bestModel``."""
    stage = getattr(stage, "bestModel", stage)
    if isinstance(stage, Pipeline | PipelineModel):
        for child in stage.getStages() if isinstance(stage, Pipeline) else stage.stages:
            yield from _leaves(child)
    else:
        yield stage


def _get_param_columns(stage: Stage, param: str) -> list[str]:
    if stage.hasParam(f"{param}s") and stage.isDefined(f"{param}s"):
        return stage.getOrDefault(f"{param}s")
    return (
        [stage.getOrDefault(param)]
        if stage.hasParam(param) and stage.isDefined(param)
        else []
    )


def _input_vector(model: Transformer) -> str | None:
    """Return the first stage's single input column, unless it is a raw feature or the stage is an RFormula."""
    first_stage = next(_leaves(model), model)
    if isinstance(first_stage, RFormulaModel):
        return None
    input_columns = _get_param_columns(
        first_stage, "featuresCol"
    ) or _get_param_columns(first_stage, "inputCol")
    return (
        input_columns[0]
        if len(input_columns) == 1 and input_columns[0].lower() not in FEATURE_COLUMNS
        else None
    )


def _with_skip_invalid(stage: Transformer) -> Transformer:
    fails_on_invalid = (
        isinstance(stage, _SKIP_CAPABLE_STAGES) and stage.getHandleInvalid() == "error"
    )
    return stage.copy({stage.handleInvalid: "skip"}) if fails_on_invalid else stage


def _fraud_index(model: Transformer, label_column: str, features_df: DataFrame) -> int:
    """Return the model's index for class 1. Models that index their label order the classes by frequency."""
    classes: Sequence[str] = ()
    for stage in _leaves(model):
        if isinstance(stage, StringIndexerModel):
            classes = dict(
                zip(_get_param_columns(stage, "outputCol"), stage.labelsArray)
            ).get(label_column, classes)
        elif isinstance(stage, RFormulaModel) and stage.getForceIndexLabel():
            labelled_df = features_df.withColumn(
                stage.getFormula().partition("~")[0].strip(), lit(1)
            )
            classes = (
                model.transform(labelled_df)
                .schema[label_column]
                .metadata["ml_attr"]["vals"]
            )
    return next(
        (index for index, name in enumerate(classes) if name in _FRAUD_LABELS), 1
    )


def added_features(
    stages: Sequence[Stage], detected_columns: Sequence[str] = ()
) -> list[str]:
    """Return ``detected_columns`` and the stages' declared output columns, excluding any consumed by a later stage."""
    added_columns = list(detected_columns)
    for stage in (leaf for stage in stages for leaf in _leaves(stage)):
        output_columns = _get_param_columns(stage, "outputCol")
        excluded = (
            _get_param_columns(stage, "inputCol")
            + _get_param_columns(stage, "featuresCol")
            + output_columns
        )
        added_columns = [
            name for name in added_columns if name not in excluded
        ] + output_columns
    return added_columns


class _FeatureAssembler(Estimator):
    """Detects upstream numeric, boolean and vector columns at fit time and assembles them with built-in MLlib stages.

    Rows with a null feature or a non-finite number are dropped, as they would fail the fit or corrupt the scaler.
    """

    def __init__(
        self,
        upstream_stages: Sequence[Stage],
        features: Sequence[str] | None,
        output: str,
    ):
        super().__init__()
        self._earlier = upstream_stages
        self._features = features
        self._output = output

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        detected_columns = [
            field.name
            for field in dataset.drop(*FEATURE_KEYS, "label").schema
            if isinstance(field.dataType, NumericType | BooleanType | VectorUDT)
        ]
        names = (
            [*FEATURE_KEYS, *added_features(self._earlier, detected_columns)]
            if self._features is None
            else self._features
        )
        columns = [
            name if name.isidentifier() else quoted(name)
            for name in dict.fromkeys(names)
        ]
        fields = zip(columns, dataset.select(columns).schema)
        vector_columns = [
            column for column, field in fields if isinstance(field.dataType, VectorUDT)
        ]
        is_valid_sql = " AND ".join(
            (
                f"{column} IS NOT NULL"
                if column in vector_columns
                else finite_sql(f"CAST({column} AS DOUBLE)")
            )
            for column in columns
        )
        assembler = VectorAssembler(inputCols=columns, outputCol=self._output)
        if not self._earlier:
            return PipelineModel([assembler])
        if (
            first_row := dataset.filter(is_valid_sql).select(vector_columns).first()
        ) is None:
            raise ValueError("the stages leave no row with finite features")
        # VectorAssembler cannot infer vector sizes from a streaming DataFrame.
        size_hints = [
            VectorSizeHint(inputCol=column, size=vector.size)
            for column, vector in zip(vector_columns, first_row)
        ]
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT * FROM __THIS__ WHERE {is_valid_sql}"
                ),
                *size_hints,
                assembler,
            ]
        )


def forest_pipeline(
    stages: Sequence[Stage],
    config: TrainingConfig,
    features: Sequence[str] | None = None,
) -> Pipeline:
    """Build a pipeline of ``stages`` followed by an assembler, a scaler and a random forest.

    ``features`` defaults to the base features plus ``added_features``.
    """
    scaler = StandardScaler(
        inputCol="unscaled_features", outputCol="features", withMean=config.centred
    )
    return Pipeline(
        stages=[
            *stages,
            _FeatureAssembler(stages, features, scaler.getInputCol()),
            scaler,
            random_forest(config),
        ]
    )


def _with_fixed_output(stage: Transformer) -> Transformer:
    """Pin the default ``outputCol``, which would otherwise be regenerated on load and break downstream stages."""
    has_explicit_output = any(
        stage.hasParam(param) and stage.isSet(param)
        for param in ("outputCol", "outputCols")
    )
    if has_explicit_output or not (
        stage.hasParam("outputCol") and stage.hasDefault("outputCol")
    ):
        return stage
    return stage.copy({stage.outputCol: stage.getOrDefault("outputCol")})


def fit_flat_pipeline(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline and flatten the result, since PySpark saves nested pipelines in a Python-only format."""
    return PipelineModel(
        [_with_fixed_output(stage) for stage in _leaves(pipeline.fit(train_df))]
    )


def logistic_pipeline(row_count: int, penalty: float = 0.005) -> Pipeline:
    """Build a logistic regression pipeline on z-scores, minimising mean loss plus ``penalty`` times the squared weights."""
    # MLlib's scaler uses the sample standard deviation, and its regression halves the L2 penalty.
    population_correction = [math.sqrt(row_count / max(row_count - 1, 1))] * len(
        FEATURE_KEYS
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURE_KEYS), outputCol="unscaled_features"),
        StandardScaler(
            inputCol="unscaled_features", outputCol="standardised", withMean=True
        ),
        ElementwiseProduct(
            scalingVec=population_correction,
            inputCol="standardised",
            outputCol="features",
        ),
        LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-13, maxIter=500
        ),
    ]
    return Pipeline(stages=stages)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with the names of its prediction column and optional probability column."""

    model: Transformer
    prediction_column: str
    probability_column: str
    fraud_index: int = 1

    @classmethod
    def of(cls, spark: SparkSession, model: Transformer) -> "Classifier":
        """Wrap a fitted model and validate it by scoring a sample row.

        If the model expects a vector input, an assembler for the 29 features is prepended.
        """
        columns = {
            "predictionCol": "prediction",
            "probabilityCol": "probability",
            "labelCol": "label",
        }
        for stage in _leaves(model):
            columns |= {
                param: name
                for param in columns
                for name in _get_param_columns(stage, param)
            }
        # Drop label preprocessing stages, since their input is unavailable at scoring time.
        label_column = columns["labelCol"]
        stages = [
            _with_skip_invalid(stage)
            for stage in _leaves(model)
            if _get_param_columns(stage, "outputCol") != [label_column]
        ]
        if vector_column := _input_vector(PipelineModel(stages)):
            stages.insert(
                0,
                VectorAssembler(inputCols=list(FEATURE_KEYS), outputCol=vector_column),
            )
        sample_df = create_local_df(
            spark, [[1.0] * len(TRANSACTION_KEY_COLUMNS)], IDENTITY_SCHEMA
        )
        try:
            fraud_index = _fraud_index(
                model, label_column, sample_df.selectExpr(*_FEATURE_ALIASES)
            )
            classifier = cls(
                PipelineModel(stages),
                columns["predictionCol"],
                columns["probabilityCol"],
                fraud_index,
            )
            classifier.score(sample_df).first()
        except (Py4JError, PySparkException) as error:
            raise InvalidModelError(
                f"the model cannot score a transaction: {error}"
            ) from error
        return classifier

    def score(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the scorable rows of a batch or streaming DataFrame with ``prediction`` and ``fraud_probability``.

        The probability is null if the model does not output one. Rows that an assembler or indexer cannot handle,
        such as those with a null from an upstream stage, are also skipped. ``extra_columns`` lists additional model
        output columns to keep. Built-in MLlib stages run in the JVM, without a shuffle.
        """
        features_df = df.filter(is_scorable()).selectExpr(
            *_FEATURE_ALIASES, "struct(*) AS scored_row"
        )
        scored_df = self.model.transform(features_df)
        probability = lit(None).cast("double")
        if self.probability_column in scored_df.columns:
            # A model trained only on class 0 has no second entry in its probability vector.
            class_probabilities = vector_to_array(scored_df[self.probability_column])
            probability = coalesce(get(class_probabilities, self.fraud_index), lit(0.0))
        prediction = scored_df[self.prediction_column].cast("double")
        if self.fraud_index != 1:
            prediction = (prediction == self.fraud_index).cast("double")
        output_struct = struct(
            prediction.alias("prediction"),
            probability.alias("fraud_probability"),
            *extra_columns,
        )
        # The generator blocks predicate pushdown, which would otherwise evaluate the model again.
        return scored_df.select("scored_row.*", inline(array(output_struct)))
