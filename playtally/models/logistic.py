"""Logistic regression that is fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit, log

from playtally.sources.scratch import materialize_with_metrics


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    The input is used as is, without sampling or feature preprocessing. If it doesn't contain both
    classes, the result is the smoothed positive rate as a constant.
    """
    train_df, metrics = materialize_with_metrics(
        train_df.select(*feature_cols, col(label_col).cast("int").alias("label")),
        rows=count("*"),
        positives=count_if(col("label") == 1),
    )
    num_rows = metrics["rows"]
    num_positives = metrics["positives"]
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(assembled_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def logit(probability: Column) -> Column:
    """Return the log odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))
