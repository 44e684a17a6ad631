import numpy as np
import pyarrow as pa
import pytest

from tests.frames import rows
from tests.llm.corpus import compute_components_and_degrees, with_conflicting_columns
from tillbook.llm.embeddings import PivotIndexConfig, link_vectors, measure_recall

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)


def create_vectors_df(spark, input_rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in input_rows], SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosines(
    rng: np.random.Generator, matrix: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """For each unit-length row, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=matrix.shape)
    orthogonal = normalize_rows(
        noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosines[:, None] * matrix + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.fixture(scope="module")
def planted(spark):
    """Return vectors with near-threshold pairs and large near- and exact-duplicate clusters, plus the ground truth."""
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.normal(size=(900, 64)))
    near_duplicates = rotate_to_cosines(
        rng, base_vectors[[0] * 600], rng.uniform(0.95, 0.999, 600)
    )
    matrix = np.vstack(
        [
            base_vectors,
            rotate_to_cosines(rng, base_vectors, rng.uniform(0.92, 0.95, 900)),
            near_duplicates,
            base_vectors[[1] * 300],
        ]
    )
    matrix = (matrix * rng.choice([1, 4], (len(matrix), 1))).astype(np.float32)
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    expected = compute_components_and_degrees(
        list(range(len(matrix))), np.argwhere(adjacency).tolist()
    )
    return create_vectors_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    ), np.array(expected)


def test_link_vectors_has_high_recall_without_false_or_duplicate_links(planted):
    vectors_df, expected = planted
    actual = np.array(
        rows(
            link_vectors(vectors_df, PivotIndexConfig(block_size=200)),
            "vec_id",
            "component_id",
            "n_links",
        )
    )
    assert (actual[:, 2] <= expected[:, 2]).all() and (actual == expected).all(
        axis=1
    ).mean() >= 0.99


def test_recall_is_measured_against_brute_force(planted):
    vectors_df, expected = planted
    strict_config = PivotIndexConfig(nearest=3, min_shared=3, block_size=700)
    linked_df = link_vectors(vectors_df, strict_config)
    queries_df = vectors_df.filter("vec_id % 20 = 0").select("vec_id")
    actual = np.array(rows(linked_df, "vec_id", "n_links"))
    recall = measure_recall(vectors_df, linked_df, queries_df, strict_config)
    assert recall == actual[::20, 1].sum() / expected[::20, 2].sum() and recall < 0.99


def test_invalid_and_incompatible_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    input_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    input_rows += [(1, [1.0, 2.0], 1)] * 2 + [
        (2, [1e30, 2e30], 1),
        (3, [1e-30, 2e-30], 1),
        (None, [1.0, 2.0], 1),
    ]
    input_rows += [
        (4, [1.0, 2.0], 2),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0, 0.0], 1),
    ]
    expected = compute_components_and_degrees(
        [*range(1, 8), *range(10, 22)], [(1, 2), (1, 3), (2, 3)]
    )
    assert (
        rows(
            link_vectors(create_vectors_df(spark, input_rows)),
            "vec_id",
            "component_id",
            "n_links",
        )
        == expected
    )
    assert rows(link_vectors(create_vectors_df(spark, []))) == []
