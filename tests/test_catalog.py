"""Test rename resolution and typo matching against brute-force reference implementations."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.analytics.catalog import typo_edges
from tallyhouse.operators.graphs import connected_components, resolve_roots


def resolve_canonical_name(links: dict[str, str], name: str) -> str:
    visited = []
    while name in links and name not in visited:
        visited.append(name)
        name = links[name]
    return min(visited[visited.index(name) :]) if name in visited else name


def find_connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def make_pairs_df(spark, pairs, second_column: str):
    return spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["name", second_column])
    )


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    rng = Random(3)
    links = {f"random {n}": f"random {rng.randrange(330)}" for n in range(300)}
    links |= {f"chain {n}": f"chain {n + 1}" for n in range(300)}
    for length in (1, 2, 3, 4, 16, 17, 64):
        links |= {
            f"cycle {length} {n}": f"cycle {length} {(n + 1) % length}"
            for n in range(length)
        }
        links |= {f"a tail {length}": f"cycle {length} {length - 1}"}

    roots = dict(resolve_roots(make_pairs_df(spark, links.items(), "target")).collect())

    assert roots == {name: resolve_canonical_name(links, name) for name in links}


def test_connected_components_match_brute_force(spark):
    rng = Random(4)
    path = [f"path {n}" for n in rng.sample(range(100), 100)]
    edges = [*zip(path, path[1:]), *((f"leaf {n}", "the hub") for n in range(50))]
    edges += [tuple(map(str, rng.sample(range(200), 2))) for _ in range(110)]

    actual = connected_components(make_pairs_df(spark, edges, "other")).collect()

    assert len(actual) == len({name for edge in edges for name in edge})
    assert find_connected_components(actual) == find_connected_components(edges)


@pytest.mark.parametrize("lengths", [range(0, 5), range(7, 11)])
def test_typo_edges_connect_exactly_the_names_one_edit_apart(spark, lengths):
    rng = Random(5)
    names = {
        "".join(rng.choices("ab🔧", k=rng.choice(lengths)))
        for _ in range(lengths.stop**2 * 4)
    }
    long_name = "".join(rng.choices("xyz ", k=5000))
    names |= {
        long_name,
        long_name[:-1],
        long_name[:2500] + "!" + long_name[2501:],
        "!!" + long_name[2:],
    }

    edges = typo_edges(
        spark.createDataFrame(pa.table({"name": sorted(names)}))
    ).collect()

    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)
    )


def test_typo_edge_count_is_linear_for_names_differing_at_one_position(spark):
    names = [f"Kettle size {chr(0x4E00 + offset)}" for offset in range(2000)]
    assert typo_edges(spark.createDataFrame(pa.table({"name": names}))).count() == 1999
