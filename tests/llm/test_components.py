"""Connected components against a plain search."""

import random

from errorscope.llm.components import connected_components


def smallest_reachable(links):
    found = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_chains_stars_and_random_links(spark):
    draw = random.Random(2)
    chain = list(range(1000, 1300))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False)) + [(7, i) for i in range(2000, 2300)] + [(5, 5), (5, 5), (7, 7)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(190)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["id"] for r in rows})
    assert {r["id"]: r["component"] for r in rows} == smallest_reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
