"""A logistic regression classifier that is saved after training and loaded for scoring."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PersistedClassifier:
    """A model stored at ``path``. The ``features`` columns must be numeric and non-null."""

    path: str
    features: Sequence[str]

    def _vector(self) -> Column:
        return array_to_vector(F.array(*self.features).cast("array<double>")).alias(
            "features"
        )

    def fit(self, examples: DataFrame, label_col: str) -> None:
        """Train on the boolean column ``label_col`` and overwrite the saved model."""
        train_df = examples.select(
            self._vector(), F.col(label_col).cast("double").alias("label")
        )
        estimator = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
        )
        estimator.fit(train_df).write().overwrite().save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the saved model's predicted probability of the positive class."""
        scored = LogisticRegressionModel.load(self.path).transform(
            df.select("*", self._vector())
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def fit_and_score(
        self, examples: DataFrame, label_col: str, df: DataFrame
    ) -> DataFrame:
        """Train and save the model, then score ``df``. If ``examples`` is empty, every row gets a score of 0.5."""
        if examples.isEmpty():
            log.warning("there are no examples to learn %s from", label_col)
            return df.withColumn("score", F.lit(0.5))
        self.fit(examples, label_col)
        return self.score(df)
