"""Predict a transaction's confirmation wait, whether it is forgotten (never confirmed), and whether it is a bulletin.

Each `train_*` function fits a model on transactions first seen before a cutoff and saves it for the corresponding
`score_*` function to use in the same run or a later one.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log, when

from blocklag.functions.amounts import has_fee_rate
from blocklag.functions.clock import timestamp_lit, micros_to_seconds
from blocklag.models import linear
from blocklag.models.features import with_arrival_features, with_output_features
from blocklag.operators import lifecycle
from blocklag.sources.store import History

# Clamp predictions to between a microsecond and about 30 years, even for inputs far outside the training data.
_LOG_SECONDS_RANGE = (math.log(1e-6), math.log(1e9))


def train_wait_model(
    history: History, cutoff: datetime, model_path: str
) -> LinearRegressionModel | None:
    """Train a regression on log wait time. Waits are evenly spread on a log scale, so it predicts a typical wait."""
    training_history = history._replace(
        txs=_filter_seen_before(history.txs, cutoff).filter(has_fee_rate())
    )
    examples = lifecycle.compute_confirmed_waits(training_history).withColumn(
        "label", log(micros_to_seconds(col("wait_us")))
    )
    return linear.fit_regression(with_arrival_features(examples), model_path)


def score_waits(txs: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Return the transactions that have a fee rate, with their `predicted_wait` in seconds."""
    low, high = _LOG_SECONDS_RANGE
    log_wait = col("log_wait")
    clamped_log_wait = (
        when(log_wait < low, low).when(log_wait > high, high).otherwise(log_wait)
    )
    scored = linear.with_prediction(
        with_arrival_features(txs.filter(has_fee_rate())), model, "log_wait"
    )
    return scored.select(*txs.columns, exp(clamped_log_wait).alias("predicted_wait"))


def train_forgotten_model(
    txs: DataFrame, relations: DataFrame, cutoff: datetime, model_path: str
) -> LogisticRegressionModel | None:
    """Train a classifier to predict which transactions are never included in a block."""
    training_txs = lifecycle.with_linked_flag(
        _filter_seen_before(txs, cutoff).filter(has_fee_rate()), relations
    )
    return linear.fit_classifier(
        with_arrival_features(training_txs).withColumn("label", ~col("linked")),
        model_path,
    )


def score_forgotten(txs: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return the transactions that have a fee rate, with their `risk` of never confirming."""
    return linear.with_probability(
        with_arrival_features(txs.filter(has_fee_rate())), model, "risk"
    ).drop("features")


def train_bulletin_model(
    txs: DataFrame, txouts: DataFrame, cutoff: datetime, model_path: str
) -> LogisticRegressionModel | None:
    """Train a classifier for the upstream bulletin label on the stored outputs of transactions with a non-null kind."""
    labelled = (
        _filter_seen_before(txs, cutoff)
        .filter("kind IS NOT NULL")
        .selectExpr("txid", "kind = 'bulletin' AS label")
    )
    return linear.fit_classifier(with_output_features(labelled, txouts), model_path)


def score_bulletins(
    txs: DataFrame, txouts: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that each transaction is a bulletin."""
    return linear.with_probability(
        with_output_features(txs, txouts), model, "score"
    ).drop("features")


def _filter_seen_before(txs: DataFrame, cutoff: datetime) -> DataFrame:
    return txs.filter(col("firstseen") < timestamp_lit(cutoff))
