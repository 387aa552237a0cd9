"""Connected components of small graphs."""

import random

import pytest

from aerocast.llm import components


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """The tables that a search writes, one for each time that it merges stars and one for the edges."""
    names, through = [], components._through
    monkeypatch.setattr(components, "_through", lambda table, name: names.append(name) or through(table, name))
    return names


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(40)] + [(500, 500), (None, 1)]
    root = {v: v for a, b in edges if a != b and a is not None for v in (a, b)}
    for _ in root:
        for a, b in edges:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r["id"], r["component"]) for r in got) == sorted(root.items())


def test_stars_are_not_merged_again(spark, written):
    """Every merge is a job of many tasks, which the driver keeps account of."""
    edges = [(i, i % 5) for i in range(5, 50)] + [(3, 53), (3, 3), (53, 3)]
    got = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: i % 5 for i in range(50)} | {53: 3}
    assert written == ["edges"]


def test_nothing_to_connect(spark, written):
    assert components.connected(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
    assert written == ["edges"]
