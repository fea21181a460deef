import random
from datetime import timedelta

from returnrisk.operators import components, graphs
from returnrisk.session import create_local_df
from tests.made_up import START, make_line
from tests.support import assert_same_rows, collect_rows, table


def count_passes(monkeypatch, module) -> list:
    calls, materialize = [], module.materialize
    monkeypatch.setattr(
        module, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


def test_traces_long_exchange_chain_to_root_in_bounded_passes(spark, monkeypatch):
    ids = random.Random(3).sample(range(10_000), 301)
    lines = [
        make_line(txn_id, START + timedelta(day), sale="Y")
        for day, txn_id in enumerate(ids)
    ]
    lines += [
        make_line(ids[n], START + timedelta(n), original=ids[n - 1])
        for n in range(1, 301)
    ]
    passes = count_passes(monkeypatch, graphs)
    chains_df = graphs.trace_exchange_chains(table(spark, "transaction_lines", lines))
    assert_same_rows(
        chains_df, [("A", ids[day], ids[0], day, float(day)) for day in range(1, 301)]
    )
    assert len(passes) <= 12


def test_connected_components_of_path_star_and_cycle_graphs(spark, monkeypatch):
    path = random.Random(4).sample(range(1000), 400)
    edges = [("A", *pair) for pair in zip(path, path[1:])]
    edges += [("A", -1, leaf) for leaf in range(2000, 2300)]
    edges += [("B", path[i], path[(i + 1) % 5]) for i in range(5)] + [
        ("B", path[7], path[8])
    ]
    passes = count_passes(monkeypatch, components)
    schema = {"retailer_id": "string", "low": "bigint", "high": "bigint"}
    components_df = components.connected_components(
        create_local_df(spark, edges, schema), ["retailer_id"]
    )
    groups = {}
    for retailer, node, component_id in collect_rows(
        components_df.select("retailer_id", "node", "leader")
    ):
        groups.setdefault((retailer, component_id), []).append(node)
    expected = [path, [-1, *range(2000, 2300)], path[:5], path[7:9]]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))
    assert len(passes) <= 2 * 13
