"""Queries that train models on the history before a cutoff and score the held-out transactions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocklag.functions.clock import timestamp_lit
from blocklag.models import predictors
from blocklag.operators import lifecycle
from blocklag.queries.common import HISTORY_END, hex_encode_binary_columns
from blocklag.runtime import new_scratch_path
from blocklag.sources.landing import read_tables
from blocklag.sources.schemas import RELATIONS, TXOUTS, TXS
from blocklag.sources.store import History

TRAINING_END = HISTORY_END - timedelta(days=4)
# Use an earlier cutoff so that some scored transactions are old enough to be labeled as forgotten.
FORGOTTEN_TRAINING_END = HISTORY_END - timedelta(days=7)


def predict_wait(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the wait time in seconds for each transaction first seen at or after `cutoff`."""
    history = History.of_folder(spark, data_dir)
    model = predictors.train_wait_model(
        history, cutoff, new_scratch_path(spark, "wait-model")
    )
    holdout_txs = history.txs.filter(col("firstseen") >= timestamp_lit(cutoff))
    return hex_encode_binary_columns(
        predictors.score_waits(holdout_txs, model).select("txid", "predicted_wait")
    )


def predict_forgotten(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORGOTTEN_TRAINING_END
) -> DataFrame:
    """Score the risk that transactions first seen at or after `cutoff` never confirm, and flag the unconfirmed ones."""
    txs, relations = read_tables(spark, data_dir, TXS, RELATIONS)
    model = predictors.train_forgotten_model(
        txs, relations, cutoff, new_scratch_path(spark, "forgotten-model")
    )
    scored = predictors.score_forgotten(
        txs.filter(col("firstseen") >= timestamp_lit(cutoff)), model
    )
    return hex_encode_binary_columns(
        lifecycle.with_linked_flag(scored, relations).selectExpr(
            "txid", "NOT linked AS unlinked", "risk"
        )
    )


def learn_bulletin_label(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train the bulletin classifier, and return each held-out transaction's score and its label, if any."""
    txs, txouts = read_tables(spark, data_dir, TXS, TXOUTS)
    model = predictors.train_bulletin_model(
        txs, txouts, cutoff, new_scratch_path(spark, "bulletin-model")
    )
    in_training_set = col("kind").isNotNull() & (
        col("firstseen") < timestamp_lit(cutoff)
    )
    holdout_txs = txs.filter(~in_training_set.eqNullSafe(True)).selectExpr(
        "txid", "kind = 'bulletin' AS is_bulletin"
    )
    return hex_encode_binary_columns(
        predictors.score_bulletins(holdout_txs, txouts, model)
    )
