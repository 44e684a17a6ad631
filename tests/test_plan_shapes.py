"""Test the physical plan properties that scalability depends on."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tillbook.analytics import queries as analytics
from tillbook.analytics.lifetime_value import cohort_clv
from tillbook.analytics.products import net_product_revenue
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_k_per_group
from tillbook.quality import queries as quality
from tillbook.session import TASK_ROWS, run_in_parallel
from tillbook.sources import scratch
from tillbook.sources.datasets import stored

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_lifetime_value_scans_each_table_once_with_column_pruning(
    spark, settings, awkward_dir, plan_of
):
    with settings(NO_BROADCAST_CONF):
        plan = plan_of(
            cohort_clv(**stored(spark, awkward_dir, "users", "orders", "payments"))
        )
    assert sorted(
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)]", plan)
    ) == [
        "order_id,status",
        "order_id,user_id,order_date,total_amount",
        "user_id,signup_date",
    ]
    assert "Expand" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_products,
        analytics.high_value_customers,
        analytics.payment_anomalies,
    ],
)
def test_rankings_avoid_global_sort(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_top_k_per_group_applies_limit_before_shuffle(spark, plan_of):
    scores = spark.range(100).selectExpr("id", "id % 3 AS key", "id % 7 AS score")
    plan = plan_of(top_k_per_group(scores, ["key"], 5, "score", "id"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("line_count", [1_200, 3_600])
def test_net_revenue_shuffles_order_items_once_into_bounded_partitions(
    spark, settings, plan_of, line_count
):
    order_count = line_count // 3
    orders = spark.range(order_count).selectExpr(
        "string(id) AS order_id", "1.00 AS total_amount"
    )
    lines = spark.range(line_count).selectExpr(
        "string(id DIV 3) AS order_id",
        "lpad(id, 4, '0') AS order_item_id",
        "id % 3 AS product_id",
        "2.0 AS line_total",
    )
    with settings({**NO_BROADCAST_CONF, TASK_ROWS.key: 100}):
        result = net_product_revenue(orders, lines)
        assert (
            re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", plan_of(result))
            == [str(line_count // 100)] * 2
        )
        assert [
            100 * revenue / order_count
            for _, revenue in rows(result, "product_id", "net_revenue")
        ] == [34, 33, 33]


def test_lookup_join_between_aggregations_allows_skew_join_optimization(
    spark, settings, plan_of
):
    scaled_down_default_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    skewed_key_expr = "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    facts = spark.range(100_000, numPartitions=8).selectExpr(
        skewed_key_expr, "sha1(string(id)) AS text"
    )
    with settings(scaled_down_default_conf):
        joined = lookup_join(facts, facts.groupBy("key").count(), "key")
        result = (
            joined.groupBy("key")
            .agg(F.max("text"), F.max("count").alias("n"))
            .filter("n > 1")
        )
        assert len(result.collect()) == 1
    assert "skew=true" in plan_of(result)


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    allow_core_conf_changes = settings(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_conf_changes, settings({"spark.checkpoint.dir": tmp_path}):
        assert scratch.materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))


def test_approx_hot_keys_scans_each_table_twice_and_avoids_single_partition(
    spark, awkward_dir, plan_of
):
    plan = plan_of(quality.approx_hot_keys(spark, awkward_dir))
    assert plan.count("FileScan") == 6 and "SinglePartition" not in plan


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    def files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    existing_df = scratch.materialize(spark.range(3))
    scratch_dfs = []

    @scratch.leaving_one_table
    def job():
        scratch_dfs.extend(
            run_in_parallel(spark, scratch.materialize, [existing_df, existing_df])
        )
        return scratch_dfs[0].union(scratch_dfs[1])

    assert job().count() == 6
    assert files_exist(existing_df) and not any(map(files_exist, scratch_dfs))
