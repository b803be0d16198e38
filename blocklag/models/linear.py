"""Fit, save and apply regularised linear models on DataFrames with `features` and `label` columns.

Fitting only sums small vectors across rows, so it needs no shuffle or sampling. Saved models are never overwritten,
so each training run needs a new path. No model is saved if the training set is empty.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blocklag.runtime import cached

# Regularisation strength as an equivalent number of examples, to avoid overfitting a short history.
_PRIOR_EXAMPLES = 50
_MIN_REG_PARAM = 0.01
_CLASSIFIER_MAX_ITER = 30
_DEFAULT_PROBABILITY = 0.5


def fit_regression(
    examples: DataFrame, model_path: str
) -> LinearRegressionModel | None:
    """Fit and save a least-squares regression model, solved in a single pass over the examples."""
    return _fit_and_save(LinearRegression(solver="normal"), examples, model_path)


def fit_classifier(
    examples: DataFrame, model_path: str
) -> LogisticRegressionModel | None:
    """Fit and save a logistic regression model for a binary label."""
    estimator = LogisticRegression(
        family="binomial", maxIter=_CLASSIFIER_MAX_ITER, tol=1e-4
    )
    return _fit_and_save(estimator, examples, model_path)


def load_regression(model_path: str) -> LinearRegressionModel:
    """Load a model saved by `fit_regression`."""
    return LinearRegressionModel.load(model_path)


def load_classifier(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by `fit_classifier`."""
    return LogisticRegressionModel.load(model_path)


def with_prediction(
    df: DataFrame, model: LinearRegressionModel | None, output_col: str
) -> DataFrame:
    """Add the model's prediction as `output_col`, or null if `model` is None."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    return model.transform(df).withColumnRenamed("prediction", output_col)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel | None, output_col: str
) -> DataFrame:
    """Add the positive-class probability as `output_col`, or 0.5 if `model` is None."""
    if model is None:
        return df.withColumn(output_col, lit(_DEFAULT_PROBABILITY))
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def _fit_and_save(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    model_path: str,
) -> LinearRegressionModel | LogisticRegressionModel | None:
    with cached(
        examples.select("features", col("label").cast("double"))
    ) as training_df:
        n_examples = training_df.count()
        if n_examples == 0:
            return None
        model = estimator.setRegParam(
            max(_PRIOR_EXAMPLES / n_examples, _MIN_REG_PARAM)
        ).fit(training_df)
    model.save(model_path)
    # Reload to drop the training summary. It references the session, which cannot be serialized for tasks once any
    # job has observed metrics in that session.
    return type(model).load(model_path)
