"""Evaluate the models and detectors on held-out transactions."""

import math
import statistics

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from blocklag.functions.clock import timestamp_lit
from blocklag.models import predictors
from blocklag.queries import inputs, predictions
from blocklag.queries.predictions import TRAINING_END
from blocklag.rules import PENDING_HORIZON
from blocklag.sources.schemas import RELATIONS, TX_OBSERVATIONS
from blocklag.sources.store import History
from tests.support import build
from tests.support.build import (
    DAY,
    T,
    digest,
    make_outputs,
    make_sighting,
    write_tables,
)
from tests.support.compare import (
    run_duckdb_query,
    read_table_records,
    collect_sorted_tuples,
)

PRICED_TXS_SQL = """
    SELECT
        lower(hex(t.txid)) AS txid,
        t.firstseen,
        (epoch_us(min(b.firstseen)) - epoch_us(t.firstseen)) / 1e6 AS wait,
        count(r.txid) = 0 AS unlinked
    FROM txs t LEFT JOIN relations r ON r.txid = t.txid LEFT JOIN blocks b ON block = hash
    WHERE extra AND fee >= 0 AND size > 0 AND t.firstseen IS NOT NULL
    GROUP BY t.txid, t.firstseen
"""


def compute_roc_auc(labels_and_scores):
    labels, scores = map(pd.Series, zip(*labels_and_scores))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_wait_model_outperforms_median_baseline(spark, sample_dir):
    confirmed = [
        row
        for row in collect_sorted_tuples(run_duckdb_query(sample_dir, PRICED_TXS_SQL))
        if (row[2] or 0) > 5e-6
    ]
    median = statistics.median(
        wait for _, first_seen, wait, _ in confirmed if first_seen < TRAINING_END
    )
    holdout_waits = {
        txid: wait
        for txid, first_seen, wait, _ in confirmed
        if first_seen >= TRAINING_END
    }
    predicted_waits = dict(
        collect_sorted_tuples(predictions.predict_wait(spark, sample_dir))
    )

    def mean_abs_log_error(predict):
        return statistics.mean(
            abs(math.log(predict(txid) / wait)) for txid, wait in holdout_waits.items()
        )

    assert mean_abs_log_error(predicted_waits.get) < 0.9 * mean_abs_log_error(
        lambda _: median
    )


def test_forgotten_model_exceeds_auc_threshold(spark, sample_dir):
    txids_past_horizon = {
        txid
        for txid, first_seen, *_ in collect_sorted_tuples(
            run_duckdb_query(sample_dir, PRICED_TXS_SQL)
        )
        if first_seen < T - PENDING_HORIZON
    }
    scored = collect_sorted_tuples(predictions.predict_forgotten(spark, sample_dir))
    assert (
        compute_roc_auc(row[1:] for row in scored if row[0] in txids_past_horizon) > 0.7
    )


def test_bulletin_model_exceeds_auc_threshold(spark, sample_dir):
    scored = collect_sorted_tuples(predictions.learn_bulletin_label(spark, sample_dir))
    assert compute_roc_auc(row[1:] for row in scored if row[1] is not None) > 0.95


@pytest.mark.parametrize(
    "predict", [predictions.predict_wait, predictions.predict_forgotten]
)
def test_scoring_works_in_session_with_observed_metrics(spark, awkward_dir, predict):
    spark.range(3).observe(Observation(), count("*")).collect()
    assert collect_sorted_tuples(predict(spark, awkward_dir))


def test_edge_case_transactions_get_finite_predictions(spark, awkward_dir):
    priced_txs = collect_sorted_tuples(run_duckdb_query(awkward_dir, PRICED_TXS_SQL))
    waits = collect_sorted_tuples(predictions.predict_wait(spark, awkward_dir))
    assert [row[0] for row in waits] == [
        txid for txid, first_seen, *_ in priced_txs if first_seen >= TRAINING_END
    ]
    assert all(0 < wait < math.inf for _, wait in waits)

    risks = collect_sorted_tuples(predictions.predict_forgotten(spark, awkward_dir))
    assert [row[:2] for row in risks] == [
        (row[0], row[3]) for row in priced_txs if row[1] >= T - 7 * DAY
    ]
    scores = collect_sorted_tuples(predictions.learn_bulletin_label(spark, awkward_dir))
    txs = read_table_records(awkward_dir, "txs")
    holdout_txs = [
        tx
        for tx in txs
        if not (tx["kind"] and tx["firstseen"] and tx["firstseen"] < TRAINING_END)
    ]
    assert [row[0] for row in scores] == sorted(tx["txid"].hex() for tx in holdout_txs)
    assert all(0 <= row[2] <= 1 for row in risks + scores)


def test_saved_model_has_no_leakage_from_transactions_after_cutoff(
    spark, sample_dir, tmp_path
):
    history = History.of_folder(spark, sample_dir)
    training_history = history._replace(
        txs=history.txs.where(col("firstseen") < timestamp_lit(TRAINING_END))
    )
    predictors.train_wait_model(history, TRAINING_END, str(tmp_path / "all"))
    reference_model = predictors.train_wait_model(
        training_history, TRAINING_END, str(tmp_path / "past")
    )
    assert list(
        LinearRegressionModel.load(str(tmp_path / "all")).coefficients
    ) == pytest.approx(reference_model.coefficients)


@pytest.mark.parametrize("all_linked", [False, True])
def test_model_trained_on_single_class_predicts_that_class(
    spark, edge_dir, tmp_path, all_linked
):
    txs = History.of_folder(spark, edge_dir).txs
    predictors.train_forgotten_model(
        txs, txs if all_linked else RELATIONS.empty(spark), T, str(tmp_path / "model")
    )
    scored_df = predictors.score_forgotten(
        txs, LogisticRegressionModel.load(str(tmp_path / "model"))
    )
    assert collect_sorted_tuples(scored_df.select("risk").distinct()) == [
        (0.0 if all_linked else 1.0,)
    ]


def test_scoring_works_with_zero_or_one_training_example(spark, edge_dir):
    def get_distinct_predictions(query, cutoff):
        return {
            row[-1] for row in collect_sorted_tuples(query(spark, edge_dir, cutoff))
        }

    assert get_distinct_predictions(predictions.predict_wait, T - 99 * DAY) == {None}
    assert get_distinct_predictions(predictions.predict_forgotten, T - 99 * DAY) == {
        0.5
    }
    assert list(get_distinct_predictions(predictions.predict_wait, T - 10 * DAY)) == [
        pytest.approx(479 * 3600)
    ]


def test_detected_bulletins_match_upstream_labels(spark, large_sample_dir):
    labels = {
        digest(row["raw"]).hex(): row["kind"] == "bulletin"
        for row in read_table_records(large_sample_dir, "tx_observations")
        if row["raw"] and row["outputs"] and row["kind"] in ("bulletin", "pubkeyhash")
    }
    detected = {
        row[0]
        for row in collect_sorted_tuples(
            inputs.bulletin_messages(spark, large_sample_dir)
        )
        if row[1]
    } & labels.keys()
    labelled = {txid for txid, is_bulletin in labels.items() if is_bulletin}
    assert len(detected & labelled) > 0.98 * len(detected | labelled)


def test_detect_bulletins_flags_sightings_and_preserves_labels(spark, large_sample_dir):
    rows = collect_sorted_tuples(inputs.detect_bulletins(spark, large_sample_dir))
    derived_kinds = dict(
        collect_sorted_tuples(
            inputs.assign_kind(spark, large_sample_dir).select("seq", "derived_kind")
        )
    )
    assert [row[0] for row in rows] == list(derived_kinds)
    assert all(
        kind == (label or ("bulletin" if flag else derived_kinds[seq]))
        for seq, label, flag, kind in rows
    )
    flagged = {seq for seq, label, flag, _ in rows if label and flag}
    labelled = {seq for seq, label, _, _ in rows if label == "bulletin"}
    assert len(flagged & labelled) >= 0.95 * max(len(flagged), len(labelled)) > 100


def test_scripts_that_differ_only_in_data_share_a_family(spark, tmp_path):
    longer_script = b"\x00\x20" + bytes(32)
    text_scripts = (b"some_prose_in_a_script", b"other_prose_of_a_sort")
    rows = [
        *[
            make_sighting(
                1,
                b"a",
                outputs=make_outputs(
                    build.NONSTANDARD, build.PUBKEYHASH, longer_script, None
                ),
            )
        ]
        * 2,
        make_sighting(
            2, b"b", T - DAY, outputs=make_outputs(build.NONSTANDARD, *text_scripts)
        ),
    ]
    assert collect_sorted_tuples(
        inputs.cluster_nonstandard_scripts(
            spark, write_tables(tmp_path, {TX_OBSERVATIONS: rows})
        )
    ) == [
        ("0 <data>", 2, 3, 22, 34, T - DAY, build.NONSTANDARD.hex()),
        ("<text>", 2, 2, 21, 22, T - DAY, text_scripts[1].hex()),
    ]
