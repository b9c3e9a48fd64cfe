from itertools import pairwise
from random import Random

from claimloom.operators.graphs import connected_components, compute_subtree_stats
from tests.builders import as_dict


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = Random(5)
    chain = rng.sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *[(399, node) for node in range(200, 399)],
        *[(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)],
        (900, 900),
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert as_dict(result_df, "node", "component") == {
        node: root for node, root in labels.items() if node != root
    }


def test_subtree_stats_handles_roots_dangling_parents_and_cycles(spark):
    rng = Random(6)
    cycle = rng.sample(range(200, 225), 25)
    parents = {
        0: None,
        100: 100,
        101: -1,
        102: 103,
        103: 102,
        **{node: node - 1 for node in range(1, 80)},
    }
    parents |= dict(pairwise([*cycle, cycle[0]]))
    parents |= {
        node: rng.choice([*range(60, 80), *cycle, *range(300, 400)])
        for node in range(300, 400)
    }

    def get_ancestor_path(node: int) -> list[int]:
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path

    paths = list(map(get_ancestor_path, parents))
    descendant_depths = {
        node: [path.index(node) for path in paths if node in path] for node in parents
    }
    result_df = compute_subtree_stats(
        spark.createDataFrame(list(parents.items()), "node INT, parent INT")
    )
    assert as_dict(result_df, "node", "size", "depth") == {
        node: (len(depths), max(depths)) for node, depths in descendant_depths.items()
    }
