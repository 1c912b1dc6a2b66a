import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ridetally.llm import queries
from ridetally.llm.components import component_roots
from ridetally.llm.simhash import drop_near_duplicates, spanning_links
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    create_df,
    make_edge_case_documents,
    make_edge_case_texts,
    words,
)


def plain_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for u, v in edges:
        if components[u] is not components[v]:
            components.update(
                dict.fromkeys(merged := components[u] | components[v], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *make_edge_case_texts(),
        "One  TWO",
        "one\x0btwo",
        "É a b",
        "é a b",
        "a b c d",
        "a b c d",
    ]
    for _ in range(3):
        mutated_words = words(rng, 500)
        for _ in range(20):
            mutated_words[rng.randrange(500)] = "changed"
            texts.append(" ".join(mutated_words))
    ids = rng.sample(range(-500, 500), len(texts))
    documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(zip(ids, map(plain_simhash, texts)))
    edges = [
        pair
        for pair in combinations(ids, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    roots = find_connected_components(ids, edges)
    assert any(distance(fingerprints[i], fingerprints[roots[i]]) > 3 for i in ids)
    rows = queries.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in ids
    )


@pytest.mark.parametrize(
    "max_distance, block_rows", [(3, 4096), (3, 16), (1, 4096), (6, 32)]
)
def test_spanning_links_preserve_connected_components(spark, max_distance, block_rows):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(14) for _ in range(150)
    ]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = [value - (1 << 63) for value in fingerprints]
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
    edges = spanning_links(fingerprints_df, max_distance, block_rows).collect()
    similar_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_finds_component_roots_in_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2050)),
        (5000, 5001),
    ]
    roots = dict(
        component_roots(create_df(spark, edges, "one long, other long")).collect()
    )
    assert roots == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in rows), key=str) == [0, 3, 4, 5, 6, 7, None]
    assert_extra_columns_unchanged(rows)


def test_deduplicates_identical_rows(spark):
    docs_df = documents(spark, ["same", "same", "same", "other"], [7, 7, None, 7])
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        (7, "other"),
        (7, "same"),
    ]
