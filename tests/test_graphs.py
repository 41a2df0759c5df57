"""Identity groups, comment threads and PageRank match single-machine reference implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from tillhouse.operators.click_paths import page_rank, build_weighted_links
from tillhouse.operators.identity import identity_groups
from tillhouse.operators.threads import resolve_comment_threads
from tillhouse.queries import behaviour, with_shared_ctes


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    neighbours = defaultdict(set)
    for device, user in filter(all, edges):
        neighbours["device", device].add(("user", user))
        neighbours["user", user].add(("device", device))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        users = [node_id for node_type, node_id in component if node_type == "user"]
        rows += [
            (*node, min(users), len(component) - len(users), len(users))
            for node in component
        ]
    return sorted(rows)


def test_identity_groups_with_long_chain_and_high_degree_device(spark):
    rng = Random(4)
    chain_edges = [(f"d{n}", f"c{n + step}") for n in range(150) for step in (0, 1)]
    star_edges = [("farm", f"f{n}") for n in range(200)]
    random_edges = [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(90)]
    edges = (
        chain_edges
        + star_edges
        + random_edges * 2
        + [("", "c1"), ("", "f1"), ("d1", None), ("farm", None)]
    )
    groups_df = identity_groups(
        create_df(spark, "mid_id string, user_id string", edges)
    )
    assert collect_sorted_rows(groups_df) == reference_connected_components(edges)


@pytest.mark.parametrize("depth", [3, 4, 16, 300])
def test_comment_threads_handle_any_depth_and_cycles(spark, depth):
    parents = {n: n - 1 for n in range(1, depth + 2)}
    parents |= {
        0: 0,
        -1: -1,
        -2: -3,
        -3: -2,
        -4: -2,
        -5: None,
        -6: 9999,
        -7: -6,
        -8: -6,
    }

    def find_root_and_depth(comment_id: int) -> tuple:
        for hops in range(len(parents)):
            if not parents[comment_id] or parents[comment_id] not in parents:
                return comment_id, hops
            comment_id = parents[comment_id]
        return None, None

    thread_sizes = Counter(
        root for root, _ in map(find_root_and_depth, parents) if root is not None
    )
    later_duplicates = [(2, 0, comment_id, 1) for comment_id in parents]
    comments = [(1, 5, *edge) for edge in parents.items()] + later_duplicates
    schema = "log_id bigint, position int, comment_id bigint, p_comment_id bigint"
    assert collect_sorted_rows(
        resolve_comment_threads(create_df(spark, schema, comments))
    ) == [
        (
            comment_id,
            *find_root_and_depth(comment_id),
            thread_sizes.get(find_root_and_depth(comment_id)[0]),
        )
        for comment_id in sorted(parents)
    ]


def reference_pagerank(transitions: list[tuple]) -> dict[int, float]:
    """Compute exact PageRank by solving its linear system."""
    sku_index = {
        sku: n for n, sku in enumerate({target for _, target, _ in transitions})
    }
    weights = np.zeros((len(sku_index), len(sku_index)))
    for source, target, weight in transitions:
        if source not in (None, target):
            weights[sku_index[target], sku_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(sku_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            sku_index,
            np.linalg.solve(
                coefficients, np.full(len(sku_index), 0.15 / len(sku_index))
            ),
        )
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 1), (1, 0, 1), (2, 0, 1)],
        [(n, n + 1, 1) for n in range(30)] + [(n, 0, 5) for n in range(31, 60)],
    ],
    ids=["no edges", "a trap of two", "a crowd before a long path"],
)
def test_page_rank_on_pathological_graphs(spark, edges):
    transitions = edges + [(None, sku, 1) for sku in range(60)]
    ranks_df = page_rank(
        create_df(spark, "source bigint, target bigint, weight bigint", transitions)
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        reference_pagerank(transitions), rel=0.001
    )


def test_page_rank_splits_high_out_degree_product(spark):
    edges = [(0, sku, sku % 7 + 1) for sku in range(1, 400)]
    edges += [(sku, sku // 2, 1) for sku in range(1, 400)]
    transitions_df = create_df(
        spark, "source bigint, target bigint, weight bigint", edges
    )
    part_sizes_df = (
        build_weighted_links(transitions_df, 0.85, links_per_part=20)
        .groupBy("source", "part")
        .count()
    )
    assert max(count for *_, count in part_sizes_df.collect()) < 40
    ranks_df = page_rank(transitions_df, links_per_part=20)
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        reference_pagerank(edges), rel=0.001
    )


@pytest.mark.parametrize("tables", ["awkward", "generated"])
def test_browse_rank_from_raw_lines(spark, awkward_dir, data_root, tables):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.1")
    sql = """
        SELECT lag(sku_id) OVER (PARTITION BY dt, mid_id ORDER BY ett, log_id, position), sku_id, 1
        FROM product_events
        WHERE event_name = 'display' AND action = '2' AND mid_id <> '' AND sku_id + ett IS NOT NULL
    """
    expected = reference_pagerank(run_sql(data_dir, with_shared_ctes(sql)).fetchall())
    ranks = dict(collect_sorted_rows(behaviour.product_browse_rank(spark, data_dir)))
    assert ranks == pytest.approx(expected, rel=0.001)
    assert sum(ranks.values()) == pytest.approx(1)
