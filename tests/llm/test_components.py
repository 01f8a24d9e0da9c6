"""Connected components against a plain walk over the links."""

from __future__ import annotations

import random

from tidewater.llm import components as module


def _smallest_reachable(links):
    least = {i: i for link in links for i in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_stars_and_repeated_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(12)] + [(40, i) for i in range(30, 50) if i != 40] + [(60, 61), (61, 60), (60, 61)]
    links += [(a, b) for a, b in ((draw.randrange(100, 140), draw.randrange(100, 140)) for _ in range(25)) if a != b]
    found = module.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == _smallest_reachable(links)


def test_settled_links_take_no_step(spark, monkeypatch):
    stored = []
    cut_lineage = module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda rows: stored.append(rows) or cut_lineage(rows))
    found = module.components(spark.createDataFrame([(2, 1), (3, 1), (5, 4)], "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert len(stored) == 1
