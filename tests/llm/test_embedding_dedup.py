import math

import numpy as np
import pytest

from tests.llm import made_up_text as made_up
from tests.support import assert_same_rows, collect_rows, query_duckdb
from txrisk.llm import queries, queries_sql
from txrisk.llm.embedding_dedup import (
    CosineSettings,
    embedding_groups,
    find_candidate_rows,
    build_pruning_stages,
)
from txrisk.sources.tables import create_small_table


def create_embeddings_df(spark, rows):
    return create_small_table(spark, rows, "vec_id bigint, embedding array<double>")


def test_embedding_duplicates_matches_reference_sql(spark, data_dir):
    expected = query_duckdb(data_dir, queries_sql.EMBEDDING_DUPLICATES)
    assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    "block_vectors, tiles_per_pass", [(100, 2), (100, 50), (250, 1), (5000, 2)]
)
def test_embedding_groups_match_all_pairs_comparison(
    spark, no_broadcasts, block_vectors, tiles_per_pass
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 16)) * np.geomspace(3, 0.6, 16)
    vectors[:300] = vectors[0] + rng.normal(size=(300, 16)) * 0.4
    vectors[300:400] = vectors[1]
    vectors = rng.permutation(vectors)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = made_up.reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        {
            "vec_id": n,
            "n_links": adjacency[n].sum() - 1,
            "component_id": label,
            "kept": n == label,
        }
        for n, label in labels.items()
    ]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = CosineSettings(
        block_vectors=block_vectors, tiles_per_pass=tiles_per_pass
    )
    assert_same_rows(embedding_groups(embeddings_df, settings), expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [-1.0, -1.0]),
    ]
    rows += [
        (5, [1.0, 1.0, 0.0]),
        (6, [2.0]),
        (7, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    actual = collect_rows(
        embedding_groups(
            made_up.with_conflicting_columns(create_embeddings_df(spark, rows))
        )
    )
    duplicates = sorted(
        (row["vec_id"], row["n_links"], row["component_id"])
        for row in actual
        if row["n_links"]
    )
    assert duplicates == [
        (1, 3, 1),
        (1, 3, 1),
        (2, 3, 1),
        (3, 3, 1),
        (6, 1, 6),
        (7, 1, 6),
    ]
    assert len(actual) == len(rows) and all(
        row["kept"] for row in actual if not row["n_links"]
    )


def test_suffix_bounds_prune_all_but_the_similar_pair():
    vectors = np.random.default_rng(2).normal(size=(200, 64))
    vectors[150] = vectors[20] + 0.1
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [
        indices.tolist()
        for indices in find_candidate_rows(
            build_pruning_stages(unit_vectors[:100]),
            build_pruning_stages(unit_vectors[100:]),
            0.9,
        )
    ] == [[20], [50]]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_embeddings_df(spark, [])).count() == 0
