"""Connected components against a plain search, on links made up here."""

import random

from tidemark.llm import components


def plain_search(links):
    """Every linked id but the least of its group, with that least id."""
    group = {x: x for link in links for x in link}
    for a, b in links:
        old, new = sorted((group[a], group[b]), reverse=True)
        group = {x: new if g == old else g for x, g in group.items()}
    return sorted((x, g) for x, g in group.items() if x != g)


def written(monkeypatch):
    """The purposes of all tables that are kept from now on."""
    purposes, keep = [], components.keep
    monkeypatch.setattr(components, "keep", lambda df, purpose: purposes.append(purpose) or keep(df, purpose))
    return purposes


def found(spark, links):
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    return sorted((r["id"], r["component"]) for r in rows)


def test_links_to_the_least_id_need_no_round(spark, monkeypatch):
    purposes = written(monkeypatch)
    links = [(-5, 7), (9, -5), (9, -5), (3, 3), (20, 21)]
    assert found(spark, links) == [(7, -5), (9, -5), (21, 20)]
    assert purposes == ["links"]
    assert found(spark, []) == []


def test_chains_rings_and_random_links(spark):
    rng = random.Random(4)
    chain = list(range(100, 130))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (50, 40), (50, 41)]
    links += [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]
    assert found(spark, links) == plain_search(links)
