"""Near-duplicate groups and components against brute force."""

import random

from errorscope.llm.components import connected_components
from errorscope.llm.near_duplicates import duplicate_groups, one_of_each_group
from tests.llm.helpers import TEXTS, documents


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label = smallest_reachable(range(len(texts)), links)
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_groups_of_edited_copies(spark):
    draw = random.Random(3)
    texts = list(TEXTS)
    for family in range(6):  # copies with up to six changed words, more than one tile part in the first family
        words = [f"w{draw.randrange(500)}" for _ in range(150)]
        for _ in range(700 if family == 0 else 20):
            copy = list(words)
            for _ in range(draw.randrange(7)):
                copy[draw.randrange(150)] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    expected = brute_force(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicate_groups(docs).collect()} == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in expected.items() if c == i}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 300), (200, 201), (201, 200)]
    nodes = {n for link in links for n in link}
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in rows} == smallest_reachable(nodes, links)


def test_empty_table(spark):
    assert duplicate_groups(documents(spark).limit(0)).count() == 0
