from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hazeline.llm.common.arrays import lengths_to_offsets
from hazeline.llm.common.staging import staging
from hazeline.llm.dedup.components import (
    connected_components,
    local_connected_components,
)
from hazeline.llm.dedup.near_copies import mark_near_duplicates, near_copy_classes
from hazeline.llm.dedup.partenum import compute_signatures
from hazeline.llm.dedup.shared_keys import find_shared_keys
from hazeline.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Document,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def find_connected_components(num_vertices: int, edges) -> list[frozenset[int]]:
    components = [frozenset([vertex]) for vertex in range(num_vertices)]
    for src, dst in edges:
        for member in (merged := components[src] | components[dst]):
            components[member] = merged
    return components


def brute_force_clusters(
    rows: list[Document], shingle_size: int, threshold: Fraction
) -> Counter:
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in split_words(row.text)]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    return Counter(
        (
            row.doc_id,
            len(shingles),
            min({rows[i].doc_id for i in members} - {None}, default=None),
            len(members),
        )
        for row, shingles, members in zip(
            rows, shingle_sets, find_connected_components(len(rows), edges)
        )
    )


def make_near_duplicate_corpus() -> list[Document]:
    """Build a corpus with a large near-threshold cluster, a chain with dissimilar ends, templated pages and duplicates."""
    cluster = [
        apply_random_edits(
            apply_random_edits(generate_text(1, 140), i % 4, i % 12), i % 3, 100 + i
        )
        for i in range(70)
    ]
    chain = [generate_text(2, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, 200 + step))
    templated_pages = [
        f"{generate_text(3, 100)} {generate_text(300 + i, 4 + i)}" for i in range(30)
    ]
    texts = [
        *cluster,
        *chain,
        *templated_pages,
        *["Short one"] * 9,
        "SHORT\n one",
        "É",
        "é",
        "",
    ]
    Random(0).shuffle(texts)
    return [*EDGE_CASE_ROWS, *(Document(i, text) for i, text in enumerate(texts))]


@pytest.mark.parametrize(
    ("width", "similarity", "block_size"),
    [(4, "0.85", 8), (5, "0.8", 1024), (2, "0.5", 16)],
)
def test_clusters_match_brute_force_pairwise_comparison(
    spark, width, similarity, block_size
):
    rows = make_near_duplicate_corpus()
    marked_rows = (
        mark_near_duplicates(
            documents(spark, rows), width, float(similarity), block_size
        )
        .drop("text")
        .collect()
    )
    actual = Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.component_size)
        for row in marked_rows
    )
    assert actual == brute_force_clusters(rows, width, Fraction(similarity))
    assert all(row.doc_id == row.component_id for row in marked_rows if row.kept)
    assert sum(row.component_size for row in marked_rows if row.kept) == len(rows)


def test_similarity_threshold_is_inclusive(spark, as_if_huge):
    words = [f"w{i}" for i in range(40)]
    rows = enumerate(
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:36])
    )
    marked_df = mark_near_duplicates(documents(spark, rows), 1, 0.85)
    assert dict(marked_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_required_number_of_signatures(threshold):
    rng = np.random.default_rng(0)
    for num_common in range(1, 400):
        num_different = int(num_common / threshold) - num_common
        num_left_only = rng.choice([0, num_different // 2])
        universe = rng.integers(2**64, size=num_common + num_different, dtype=np.uint64)
        pair = universe[: num_common + num_left_only], universe[num_left_only:]
        set_ids, hashes, bands, min_matches = compute_signatures(
            np.concatenate(pair), lengths_to_offsets(list(map(len, pair))), threshold
        )
        band = max(bands[set_ids == set_id].min() for set_id in (0, 1))
        shared_hashes = np.intersect1d(
            *(hashes[(set_ids == set_id) & (bands == band)] for set_id in (0, 1))
        )
        assert (
            len(shared_hashes)
            >= min_matches[bands == band].max()
            >= min_matches.min()
            >= 1
        )


@pytest.mark.parametrize("fan_out", [3, 1024], ids=["several hops", "one hop"])
def test_find_shared_keys_returns_keys_with_multiple_owners(spark, fan_out):
    def parse_keys(texts):
        tokenized_rows = enumerate(map(str.split, texts.to_pylist()))
        entries = [
            (row_index, int(key), position)
            for row_index, keys in tokenized_rows
            for position, key in enumerate(keys)
        ]
        return tuple(np.array(entries, np.int64).reshape(-1, 3).T.copy())

    rng = Random(0)
    keys_by_owner = {
        owner: [7, *rng.choices(range(-3000, 3000), k=30), 9000 + owner, 9000 + owner]
        for owner in range(60)
    }
    rows = [
        (owner, " ".join(map(str, keys))) for owner, keys in keys_by_owner.items()
    ] * 2 + [(99, "")]
    texts_df = create_local_dataframe(
        spark, rows, "owner bigint, text string"
    ).repartition(5)
    actual = find_shared_keys(
        texts_df, parse_keys, ["at"], 2000, keys_per_shard=100, fan_out=fan_out
    ).collect()
    owner_counts = Counter(key for keys in keys_by_owner.values() for key in set(keys))
    expected = {
        (key, owner, position)
        for owner, keys in keys_by_owner.items()
        for position, key in enumerate(keys)
        if owner_counts[key] > 1
    }
    assert set(map(tuple, actual)) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [(i, i + 1) for i in range(120)] + [(200, i) for i in range(130, 260)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = find_connected_components(500, edges)
    assert local_connected_components(500, *np.transpose(edges)).tolist() == list(
        map(min, expected)
    )
    with staging(spark) as stage:
        components_pdf = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), stage
        ).toPandas()
    assert set(components_pdf.groupby("component").vertex.agg(frozenset)) == {
        component for component in expected if len(component) > 1
    }


def test_find_shared_keys_shuffles_keys_in_batches(spark):
    def emit_all_keys(texts):
        return np.repeat(np.arange(len(texts)), 1000), np.tile(
            np.arange(1000), len(texts)
        )

    def checkpoint_and_record(df):
        batch_dfs.append(df.checkpoint())
        return batch_dfs[-1]

    texts_df = create_local_dataframe(
        spark, [(1, "one"), (2, "other")], "owner bigint, text string"
    )
    batch_dfs = []
    actual = find_shared_keys(
        texts_df, emit_all_keys, [], 2000, stage=checkpoint_and_record
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (key, owner) for key in range(1000) for owner in (1, 2)
    ]
    assert max(batch_df.count() for batch_df in batch_dfs) < 0.6 * len(actual)
