"""Test the chain and spending graph queries against a brute-force Python reference implementation."""

import io
import math
import random
import statistics
from collections import defaultdict
from graphlib import TopologicalSorter

import pytest

from blocklag import runtime
from blocklag.operators import keyed, nearest, paths, spending
from blocklag.plans.spends import write_spends
from blocklag.queries import graphs
from blocklag.sources.landing import read_table
from blocklag.sources.schemas import BLOCK_OBSERVATIONS, RELATIONS, TXS
from tests.support.build import (
    US,
    T,
    digest,
    make_dataframe,
    make_block_header,
    serialise_tx,
    write_tables,
)
from tests.support.compare import sort_rows, read_table_records, collect_sorted_tuples


def read_inputs(raw):
    stream = io.BytesIO(raw or b"")

    def read_bytes(size):
        if size > len(stream.getvalue()) - stream.tell():
            raise EOFError
        return stream.read(size)

    def read_compact_size():
        prefix = read_bytes(1)[0]
        return (
            prefix
            if prefix < 0xFD
            else int.from_bytes(read_bytes(2 ** (prefix - 0xFC)), "little")
        )

    inputs = set()
    try:
        read_bytes(4)
        for _ in range(read_compact_size()):
            inputs.add((read_bytes(32), int.from_bytes(read_bytes(4), "little")))
            read_bytes(read_compact_size() + 4)
        for _ in range(read_compact_size()):
            read_bytes(8)
            read_bytes(read_compact_size())
        read_bytes(4)
    except EOFError:
        return set()
    return set() if stream.read() else inputs


class SpendingGraph:
    def __init__(self, data_dir):
        txs = read_table_records(data_dir, "txs")
        self.linked = {row["txid"] for row in read_table_records(data_dir, "relations")}
        self.inputs = {tx["txid"]: read_inputs(tx["raw"]) for tx in txs}
        verified_txids = {
            tx["txid"]
            for tx in txs
            if tx["raw"] is not None and digest(tx["raw"]) == tx["txid"]
        }
        self.trusted = {
            txid: outpoints if txid in verified_txids else set()
            for txid, outpoints in self.inputs.items()
        }
        pending = self.inputs.keys() - self.linked
        self.parents = {
            txid: {parent for parent, _ in self.trusted[txid]} & pending
            for txid in pending
        }
        self.parents_first = list(TopologicalSorter(self.parents).static_order())

    def conflicts(self):
        spenders = defaultdict(list)
        for txid, outpoints in self.inputs.items():
            for outpoint in outpoints:
                spenders[outpoint].append(txid)
        return sort_rows(
            (parent.hex(), vout, txid.hex(), len(spender_txids), txid in self.linked)
            for (parent, vout), spender_txids in spenders.items()
            for txid in spender_txids
            if len(spender_txids) > 1
        )

    def depths(self):
        depth = {}
        for txid in self.parents_first:
            depth[txid] = max(
                (depth[parent] + 1 for parent in self.parents[txid]), default=0
            )
        return sort_rows(
            (txid.hex(), len(self.parents[txid]), depth[txid]) for txid in depth
        )

    def doomed(self):
        confirmed_spends = {
            outpoint for txid in self.linked for outpoint in self.trusted.get(txid, ())
        }
        nearest_conflict = {}
        for txid in self.parents_first:
            candidates = [
                (nearest_conflict[parent][0] + 1, nearest_conflict[parent][1])
                for parent in self.parents[txid] & nearest_conflict.keys()
            ]
            if self.trusted[txid] & confirmed_spends:
                nearest_conflict[txid] = (0, txid.hex())
            elif candidates:
                nearest_conflict[txid] = min(candidates)
        return sort_rows(
            (txid.hex(), *conflict) for txid, conflict in nearest_conflict.items()
        )

    def unspent(self, txouts):
        spenders = defaultdict(set)
        for txid, outpoints in self.trusted.items():
            for outpoint in outpoints:
                spenders[outpoint].add(txid)
        return sort_rows(
            (txid.hex(), vout, val, kind, len(spenders[txid, vout]))
            for txid, vout, val, kind in map(dict.values, txouts)
            if txid in self.linked and not spenders[txid, vout] & self.linked
        )


@pytest.fixture(scope="module")
def deep_dir(spark, tmp_path_factory):
    """Write a chain of 600 transactions starting from the unconfirmed side of a double spend.

    The chain has four segments, whose transactions spend from: the previous transaction; the previous two;
    the previous one and an independent root; and one to three chosen at random from the previous eight.
    """
    rng = random.Random(3)
    confirmed_tx = serialise_tx([(b"\x01" * 32, 0)], signature=b"won")
    conflicting_tx = serialise_tx([(b"\x01" * 32, 0)])
    chain, side_roots = [conflicting_tx], []
    for step in range(1, 600):
        parents = chain[-1:]
        if 150 <= step < 300:
            parents = chain[-2:]
        elif 300 <= step < 450:
            side_roots.append(serialise_tx([(rng.randbytes(32), 0)]))
            parents = [chain[-1], side_roots[-1]]
        elif step >= 450:
            parents = rng.sample(chain[-8:], rng.randint(1, 3))
        chain.append(serialise_tx([(digest(parent), step) for parent in parents]))
    txs = [
        {"txid": digest(raw), "raw": raw} for raw in [confirmed_tx, *chain, *side_roots]
    ]
    return write_tables(
        tmp_path_factory.mktemp("deep"),
        {TXS: txs, RELATIONS: [(digest(confirmed_tx), None)]},
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "deep_dir"])
def graph_dir(request):
    return request.getfixturevalue(request.param)


def test_double_spends(spark, graph_dir):
    assert (
        collect_sorted_tuples(graphs.double_spend_conflicts(spark, graph_dir))
        == SpendingGraph(graph_dir).conflicts()
        != []
    )


def test_ancestor_depths(spark, graph_dir):
    assert (
        collect_sorted_tuples(graphs.pending_ancestor_depth(spark, graph_dir))
        == SpendingGraph(graph_dir).depths()
        != []
    )


def test_doomed_descendants(spark, graph_dir):
    assert (
        collect_sorted_tuples(graphs.doomed_descendants(spark, graph_dir))
        == SpendingGraph(graph_dir).doomed()
        != []
    )


def test_unspent_outputs(spark, data_dir):
    expected = SpendingGraph(data_dir).unspent(read_table_records(data_dir, "txouts"))
    assert (
        collect_sorted_tuples(graphs.unspent_outputs(spark, data_dir)) == expected != []
    )


def test_deep_dag_needs_logarithmic_writes_and_does_not_rewrite_resolved_nodes(
    spark, tmp_path, monkeypatch
):
    confirmed_tx = serialise_tx([(bytes(32), 0)], signature=b"won")
    chain = [serialise_tx([(bytes(32), 0)])]
    for step in range(1, 10_000):
        chain.append(serialise_tx([(digest(parent), step) for parent in chain[-2:]]))
    roots = [serialise_tx([(bytes(32), vout)]) for vout in range(1, 2001)]
    unrelated_txs = roots + [
        serialise_tx([(digest(parent), 0) for parent in pair])
        for pair in zip(roots[::2], roots[1::2])
    ]
    txs = [
        {"txid": digest(raw), "raw": raw}
        for raw in [confirmed_tx, *chain, *unrelated_txs]
    ]
    input_dir = write_tables(
        tmp_path, {TXS: txs, RELATIONS: [(digest(confirmed_tx), None)]}
    )

    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(runtime.materialize(df, purpose))
        return materialized_dfs[-1]

    for module in (nearest, paths, spending):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    assert (
        collect_sorted_tuples(graphs.doomed_descendants(spark, input_dir))
        == SpendingGraph(input_dir).doomed()
    )
    assert len(materialized_dfs) <= 4 * math.log2(len(chain))
    assert (
        sum(df.count() > len(chain) for df in materialized_dfs if "ways" in df.columns)
        == 2
    )


def test_precomputed_spends_table_gives_same_results_without_decoding(
    spark, awkward_dir, tmp_path, monkeypatch
):
    spends_path = str(tmp_path / "spends")
    graph = SpendingGraph(awkward_dir)
    write_spends(read_table(spark, awkward_dir, TXS), spends_path)
    expected_waits = collect_sorted_tuples(
        graphs.wait_behind_parents(spark, awkward_dir)
    )
    monkeypatch.delattr(spending, "decoded")
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", -1)
    assert (
        collect_sorted_tuples(
            graphs.double_spend_conflicts(spark, awkward_dir, spends_path)
        )
        == graph.conflicts()
    )
    assert (
        collect_sorted_tuples(
            graphs.pending_ancestor_depth(spark, awkward_dir, spends_path)
        )
        == graph.depths()
    )
    assert (
        collect_sorted_tuples(
            graphs.doomed_descendants(spark, awkward_dir, spends_path)
        )
        == graph.doomed()
    )
    assert (
        collect_sorted_tuples(
            graphs.wait_behind_parents(spark, awkward_dir, spends_path)
        )
        == expected_waits
    )


def test_wait_behind_parents(spark, data_dir):
    block_times = {
        block["hash"]: block["firstseen"]
        for block in read_table_records(data_dir, "blocks")
    }
    mined_at = {}
    for link in read_table_records(data_dir, "relations"):
        if block_time := block_times.get(link["block"]):
            mined_at[link["txid"]] = min(
                block_time, mined_at.get(link["txid"], block_time)
            )
    txs = {
        tx["txid"]: tx
        for tx in read_table_records(data_dir, "txs")
        if tx["txid"] in mined_at
    }

    waits_by_kind = defaultdict(list)
    for txid, tx in txs.items():
        if tx["firstseen"] and mined_at[txid] - tx["firstseen"] > 5 * US:
            parent_times = [
                mined_at[parent]
                for parent, _ in read_inputs(tx["raw"])
                if parent in txs
            ]
            unblocked_at = min(max([tx["firstseen"], *parent_times]), mined_at[txid])
            waits_by_kind[tx["kind"]].append(
                [
                    (ts - tx["firstseen"]).total_seconds()
                    for ts in (mined_at[txid], unblocked_at)
                ]
            )

    actual = collect_sorted_tuples(graphs.wait_behind_parents(spark, data_dir))
    assert {row[0] for row in actual} == waits_by_kind.keys()
    for kind, *metrics in actual:
        blocked, unblocked = (
            [wait for wait, delay in waits_by_kind[kind] if (delay > 0) == is_blocked]
            for is_blocked in (True, False)
        )
        means = [
            statistics.mean(waits) if waits else None for waits in (blocked, unblocked)
        ]
        delay_share = sum(delay for _, delay in waits_by_kind[kind]) / sum(
            blocked + unblocked
        )
        assert metrics == pytest.approx(
            [len(blocked + unblocked), len(blocked), *means, delay_share]
        )


@pytest.mark.parametrize("length", [1, 2, 5, 17, 1500])
def test_best_chain_runs_from_root_to_first_seen_highest_block(spark, tmp_path, length):
    chain = [make_block_header(bytes(32))]
    for _ in range(length - 1):
        chain.append(make_block_header(digest(chain[-1])))
    fork_headers = [make_block_header(digest(parent), nonce=1) for parent in chain[:-1]]
    observations = [
        (seq, T, header)
        for seq, header in enumerate(fork_headers[:-1] + chain + fork_headers[-1:])
    ]

    heights_df = graphs.block_chain_heights(
        spark, write_tables(tmp_path, {BLOCK_OBSERVATIONS: observations})
    )
    expected = [
        (digest(header).hex(), height, True) for height, header in enumerate(chain)
    ]
    expected += [
        (digest(header).hex(), height + 1, False)
        for height, header in enumerate(fork_headers)
    ]
    assert collect_sorted_tuples(
        heights_df.select("hash", "height", "on_best_chain")
    ) == sort_rows(expected)


def test_pointer_jumping_converges_in_logarithmic_passes(spark):
    passes = paths.run_pointer_jumping(
        spark.range(1, 50_000).selectExpr("id AS node", "id - 1 AS top", "1L AS steps")
    )
    assert len(passes) <= 10
    assert passes[-1].filter("top = 0 AND steps = node").count() == 49_999


def test_pointer_jumping_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        paths.run_pointer_jumping(
            make_dataframe(
                spark, "node int, top int, steps bigint", [(1, 2, 1), (2, 1, 1)]
            )
        )
