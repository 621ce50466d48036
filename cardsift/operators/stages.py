"""A custom pipeline estimator. Also serves as an example of a stage that supports MLlib persistence."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsift.functions.numbers import double_literal
from cardsift.operators.features import Moments
from cardsift.schema import FEATURE_KEYS


class _OddnessParams(
    HasInputCols,
    HasOutputCol,
    HasLabelCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCols=list(FEATURE_KEYS), outputCol="oddness")
        self._set(**params)


class OddnessModel(_OddnessParams, Model):
    """Adds an anomaly score, the inputs' mean squared z-score. Fitted statistics are params, so MLlib saves them."""

    means = Param(
        Params._dummy(),
        "means",
        "the mean of each input column",
        TypeConverters.toListFloat,
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "their standard deviations",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        )
        squared_z_scores = [
            (
                f"pow(({name} - {double_literal(mean)}) / {double_literal(std)}, 2)"
                if std
                else "0D"
            )
            for name, mean, std in column_stats
        ]
        return dataset.withColumn(
            self.getOutputCol(),
            expr(" + ".join(squared_z_scores)) / len(squared_z_scores),
        )


class Oddness(_OddnessParams, Estimator):
    """Fits the mean and population standard deviation of each input column on legitimate rows (label 0).

    Zero-variance columns contribute 0 to the anomaly score, as do all columns if there are no legitimate rows.
    """

    def _fit(self, dataset: DataFrame) -> OddnessModel:
        baseline = Moments(
            dataset.filter(col(self.getLabelCol()) == 0), self.getInputCols()
        )
        return self._copyValues(
            OddnessModel(means=baseline.means, deviations=baseline.population_stds)
        )
