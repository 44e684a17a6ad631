"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.frames import SMALL_DATA_CONF, create_df, rows
from tillbook.graphs.bundles import frequent_bundles, products_bought_together
from tillbook.graphs.centrality import product_centrality
from tillbook.operators.components import connected_components
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.running import (
    group_sum,
    max_before,
    with_running_aggregates,
    sum_before,
)
from tillbook.operators.sizing import run_with_sized_partitions
from tillbook.session import (
    BROADCAST_KEYS,
    HOT_GROUP_ROWS,
    LEDGER_SCAN_BYTES,
    PAIR_TILE_SIZE,
    TASK_ROWS,
    run_in_parallel,
)
from tillbook.sources.incremental import (
    MergeTable,
    latest_value_aggregates,
    sum_aggregates,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ORDER_LINE_SCHEMA = {"order_id": "string", "product_id": "string"}


@pytest.mark.parametrize("hot_rows", [0, 40, 10_000])
def test_running_aggregates_are_independent_of_skew_threshold(
    spark, settings, hot_rows
):
    rng = Random(1)
    keys = [rng.choice([None, "hot", f"g{rng.randrange(20)}"]) for _ in range(400)]
    data = [(key, step, rng.choice([None, -3, step])) for step, key in enumerate(keys)]
    value_col = F.col("value")
    aggregates = {
        "before": sum_before(value_col),
        "peak": max_before(value_col),
        "whole": group_sum(value_col),
    }
    with settings({**NO_COALESCE_CONF, HOT_GROUP_ROWS.key: hot_rows}):
        df = create_df(
            spark, {"key": "string", "step": "bigint", "value": "bigint"}, data
        )
        result = rows(
            with_running_aggregates(df, ["key"], [F.desc("step")], aggregates)
        )

    assert len(result) == len(data)
    for key, step, _, prior_sum, prior_max, total in result:
        group = [(s, v) for k, s, v in data if k == key and v is not None]
        prior = [v for s, v in group if s > step]
        assert (prior_sum, prior_max, total or 0) == (
            sum(prior),
            max(prior, default=None),
            sum(v for _, v in group),
        )


@pytest.mark.parametrize("row_count", [4_000, 20_000])
def test_running_aggregates_scale_partitions_with_row_count(spark, settings, row_count):
    steps = spark.range(row_count).selectExpr("id DIV 4 AS key", "id AS step")
    with settings({TASK_ROWS.key: 500}):
        numbered = with_running_aggregates(
            steps, ["key"], ["step"], {"place": sum_before(F.lit(1))}
        )
        result = rows(
            numbered.withColumn("task", F.spark_partition_id()), "step", "place", "task"
        )
    assert [(step, position) for step, position, _ in result] == [
        (step, step % 4) for step in range(row_count)
    ]
    assert max(Counter(partition_id for _, _, partition_id in result).values()) < 750


def test_sized_partitions_scale_with_row_count_and_restore_config(spark, settings):
    def job():
        hashes = spark.range(40_000).selectExpr("md5(string(id)) AS text").distinct()
        return hashes.withColumn("task", F.spark_partition_id())

    with settings({TASK_ROWS.key: 1_000}):
        original_conf = spark.conf.getAll
        results = run_in_parallel(
            spark,
            lambda row_count: run_with_sized_partitions(spark, row_count, job),
            [40_000, 50_000],
        )
        assert spark.conf.getAll == original_conf
    for result in results:
        partition_sizes = Counter(rows(result, "task"))
        assert (
            partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 1_500
        )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(2).sample(range(1000, 1200), 200)
    star = [(900, leaf) for leaf in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (501, 502),
        (502, 503),
        (503, 501),
        (700, 700),
    ]
    expected = (
        dict.fromkeys(chain, 1000)
        | dict.fromkeys([900, *range(300)], 0)
        | dict.fromkeys([501, 502, 503], 501)
    )
    assert rows(
        connected_components(create_df(spark, {"a": "bigint", "b": "bigint"}, edges))
    ) == sorted(expected.items())


def test_bundle_counts_are_exact_for_regular_and_bulk_baskets(spark, settings):
    rng = Random(4)
    orders = [
        [f"P{rng.randrange(14)}" for _ in range(rng.choice([1, 4, 6, 9, 30]))]
        for _ in range(40)
    ]
    counts = Counter(
        bundle
        for order in orders
        for n in (3, 4, 5)
        for bundle in combinations(sorted(set(order)), n)
    )
    lines = create_df(
        spark,
        ORDER_LINE_SCHEMA,
        [(str(i), product) for i, order in enumerate(orders) for product in order],
    )

    with settings({PAIR_TILE_SIZE.key: 6}):
        actual = rows(
            frequent_bundles(lines, max_size=5, min_baskets=7),
            "product_ids",
            "basket_count",
        )
    assert actual == sorted(
        (",".join(bundle), n) for bundle, n in counts.items() if n >= 7
    )
    assert {ids.count(",") for ids, _ in actual} == {2, 3, 4}


def test_full_catalogue_orders_avoid_pair_explosion(spark):
    # Enumerating the product pairs in these two orders would produce ten billion rows.
    full_catalogue = spark.range(200_000).selectExpr(
        "string(id % 2) AS order_id", "'P' || (id DIV 2) AS product_id"
    )
    lines = full_catalogue.union(
        create_df(
            spark,
            ORDER_LINE_SCHEMA,
            [("small", "P1"), ("small", "P2"), ("small", "other")],
        )
    )

    assert rows(
        products_bought_together(lines), "product_a", "product_b", "together"
    ) == [("P1", "P2", 3)]
    centrality = (
        product_centrality(lines, iterations=2)
        .groupBy("neighbours")
        .agg(F.count("*"), F.sum("score"))
    )
    degree_stats = rows(centrality)
    assert [row[:2] for row in degree_stats] == [(2, 1), (99_999, 99_998), (100_000, 2)]
    assert sum(row[2] for row in degree_stats) == pytest.approx(1)


def test_pair_and_neighbour_counts_are_exact_for_overlapping_bulk_baskets(
    spark, settings
):
    rng = Random(6)
    orders = [
        {f"P{start + rng.randrange(12)}" for _ in range(rng.choice([2, 9, 9]))}
        for start in range(150)
    ]
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    lines = create_df(
        spark,
        ORDER_LINE_SCHEMA,
        [(str(i), product) for i, order in enumerate(orders) for product in order],
    )
    with settings({PAIR_TILE_SIZE.key: 3}):
        pairs = rows(
            products_bought_together(lines), "product_a", "product_b", "together"
        )
        neighbour_counts = rows(
            product_centrality(lines, iterations=0), "product_id", "neighbours"
        )
    assert pairs == sorted((*pair, n) for pair, n in pair_counts.items() if n >= 3)
    assert dict(neighbour_counts) == Counter(
        product for pair in pair_counts for product in pair
    )


def test_many_bulk_orders_avoid_pair_explosion(spark):
    # Enumerating the product pairs in these 200 orders would produce 2.5 billion rows.
    ids = spark.range(200 * 5_000, numPartitions=8)
    lines = ids.selectExpr("string(id % 200) AS order_id", "string(id) AS product_id")
    assert (
        products_bought_together(lines).isEmpty() and frequent_bundles(lines).isEmpty()
    )
    assert rows(
        product_centrality(lines, iterations=1).groupBy("neighbours").count()
    ) == [(4_999, 1_000_000)]


def count_scanned_rows(df) -> int:
    """Return the number of rows read by file scans. The plan must already have run with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


@pytest.mark.parametrize("as_snapshot", [True, False])
def test_small_batch_avoids_full_scan_of_large_merge_table(
    spark, settings, tmp_path, as_snapshot
):
    def build_records(ids):
        return ids.selectExpr("'ORD-' || id AS key", "1L AS n")

    table = MergeTable(
        spark, str(tmp_path), {"key": "string"}, sum_aggregates({"n": "bigint"})
    )
    history = build_records(spark.range(1_000_000, 2_500_000))
    with settings(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.enabled": "false",
            LEDGER_SCAN_BYTES.key: 0,
        }
    ):
        table.initialize(history) if as_snapshot else table.merge(0, history)
        updated_ids = spark.range(1_000_007, 2_500_000, 600_000)
        new_ids = spark.range(2_500_000, 2_501_000)
        table.merge(1, build_records(updated_ids.union(new_ids)))
        changes = table.changes(1).groupBy("sign", "n").count()
        assert sorted(changes.collect()) == [(-1, 1, 3), (1, 1, 1000), (1, 2, 3)]
    assert 1000 < count_scanned_rows(changes) < 150_000


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, settings, capsys, limit, broadcast
):
    with settings(
        {BROADCAST_KEYS.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        matched_df = filter_by_keys(spark.range(100), spark.range(10))
        matched_df.explain()
        assert rows(matched_df) == rows(spark.range(10))
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_merge_table_is_consistent_across_compactions(spark, tmp_path):
    def open_table() -> MergeTable:
        aggregates = latest_value_aggregates({"label": "string"}) | sum_aggregates(
            {"n": "bigint"}
        )
        return MergeTable(
            spark, str(tmp_path), {"key": "string"}, aggregates, compact_every=2
        )

    rng = Random(5)
    history = defaultdict(list)
    state = {}
    record_numbers = iter(rng.sample(range(100), 100))
    for batch_no in range(6):
        keys = rng.choices([None, *"abcd"], k=3)
        batch = [
            (key, rng.choice([None, "x", "y"]), next(record_numbers), 1) for key in keys
        ]
        schema = {
            "key": "string",
            "label": "string",
            "record_no": "bigint",
            "n": "bigint",
        }
        for _ in range(2):
            open_table().merge(batch_no, create_df(spark, schema, batch))

        prev_state = dict(state)
        for row in batch:
            history[row[0]].append(row)
            state[row[0]] = (
                *max(history[row[0]], key=lambda version: version[2])[:3],
                len(history[row[0]]),
            )
        assert Counter(rows(open_table().read())) == Counter(state.values())
        expected_changes = {
            (*prev_state[key], -1) for key in keys if key in prev_state
        } | {(*state[key], 1) for key in keys}
        assert (
            set(
                rows(
                    open_table().changes(batch_no),
                    "key",
                    "label",
                    "record_no",
                    "n",
                    "sign",
                )
            )
            == expected_changes
        )
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch_2",
        "batch_4",
    ]


def test_small_batches_are_compacted_without_rewriting_a_large_table(
    spark, settings, tmp_path
):
    table = MergeTable(
        spark,
        str(tmp_path),
        {"id": "bigint"},
        sum_aggregates({"n": "bigint"}),
        compact_every=2,
    )
    with settings(SMALL_DATA_CONF):
        table.initialize(spark.range(50_000).withColumn("n", F.lit(0)))
        for batch_no in (0, 1, 2, 2, 3, 4):
            table.merge(batch_no, spark.range(batch_no + 1).withColumn("n", F.lit(1)))
        assert rows(table.read().filter("n > 0")) == [
            (0, 5),
            (1, 4),
            (2, 3),
            (3, 2),
            (4, 1),
        ]
        assert rows(table.changes(4).filter("id = 0"), "sign", "n") == [(-1, 4), (1, 5)]
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["batch_0"]
    assert sorted(path.name for path in (tmp_path / "digests").iterdir()) == [
        "batch_2",
        "batch_4",
    ]
