"""Trains models on stored transactions and scores newer transactions with a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.models import linear, predictors
from blocklag.rules import PENDING_HORIZON
from blocklag.sources.schemas import TXOUTS
from blocklag.sources.store import History, open_store, read_txs

MODELS = ("wait", "forgotten", "bulletin")


def train(
    spark: SparkSession,
    model_name: str,
    store_location: str,
    as_of: datetime,
    model_path: str,
) -> None:
    """Fit and save one of the `MODELS`, using transactions older than `PENDING_HORIZON` at `as_of`."""
    store = open_store(spark, store_location)
    cutoff = as_of - PENDING_HORIZON
    history = History.of_store(store)
    fit = {
        "wait": lambda: predictors.train_wait_model(history, cutoff, model_path),
        "forgotten": lambda: predictors.train_forgotten_model(
            history.txs, history.relations, cutoff, model_path
        ),
        "bulletin": lambda: predictors.train_bulletin_model(
            history.txs, store.read(TXOUTS), cutoff, model_path
        ),
    }[model_name]
    if fit() is None:
        raise ValueError(
            f"the store has nothing from before {cutoff} for the {model_name} model to learn from"
        )


def score(
    spark: SparkSession,
    model_name: str,
    store_location: str,
    since: datetime,
    model_path: str,
) -> DataFrame:
    """Return transactions first seen at or after `since`, with the saved model's predictions."""
    store = open_store(spark, store_location)
    txs = read_txs(store, since).drop("raw")
    return {
        "wait": lambda: predictors.score_waits(txs, linear.load_regression(model_path)),
        "forgotten": lambda: predictors.score_forgotten(
            txs, linear.load_classifier(model_path)
        ),
        "bulletin": lambda: predictors.score_bulletins(
            txs, store.read(TXOUTS), linear.load_classifier(model_path)
        ),
    }[model_name]()
