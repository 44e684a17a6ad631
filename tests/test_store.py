from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tillbook.sources.datasets import stored
from tillbook.sources.provenance import compute_content_fingerprints, manifest
from tillbook.sources.store import NoLoad, Store

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def with_failing_column(df):
    """Return the DataFrame with its first column set to raise an error partway through a write."""
    key_column = df.columns[0]
    failing_expr = F.when(F.spark_partition_id() == 0, F.col(key_column)).otherwise(
        F.raise_error("cut off")
    )
    return df.repartition(2).withColumn(key_column, failing_expr)


def test_failed_load_is_not_published_and_resumes_without_rewriting_tables(
    spark, shop, store
):
    first_load = store.publish(
        "first", {name: table.limit(1) for name, table in shop.items()}
    )
    with pytest.raises(Exception, match="cut off"):
        store.publish("second", {**shop, "orders": with_failing_column(shop["orders"])})
    assert Store(spark, store.folder).loads() == [first_load]

    user_files = sorted(Path(store.folder).glob("*-second/users/*"))
    second_load = Store(spark, store.folder).publish("second", shop)
    assert (
        user_files and sorted(Path(second_load.path("users")).iterdir()) == user_files
    )
    assert store.publish("second", shop) == second_load
    assert store.loads() == [first_load, second_load]
    assert rows(stored(spark, store.folder)["orders"]) == rows(shop["orders"])


def test_failed_load_restarts_from_scratch_after_another_load_completes(shop, store):
    with pytest.raises(Exception, match="cut off"):
        store.publish(
            "slow",
            {
                **shop,
                "users": shop["users"].limit(1),
                "orders": with_failing_column(shop["orders"]),
            },
        )
    store.publish("quick", shop)
    store.publish("slow", shop)
    assert store.current().run_id == "slow"
    assert store.current().tables()["users"].count() == 5


def test_failed_load_is_not_resumed_by_another_job(shop, store):
    with pytest.raises(Exception, match="cut off"):
        store.publish(
            "day2",
            {
                **shop,
                "users": shop["users"].limit(1),
                "orders": with_failing_column(shop["orders"]),
            },
            job="merge",
        )
    assert store.publish("day2", shop, job="delete").tables()["users"].count() == 5


def test_reading_store_without_loads_raises(spark, tmp_path):
    with pytest.raises(NoLoad):
        stored(spark, str(tmp_path))


def test_publish_requires_valid_run_id_and_all_five_tables(shop, store):
    with pytest.raises(ValueError, match="run id"):
        store.publish("../elsewhere", shop)
    with pytest.raises(ValueError, match="payments"):
        store.publish("partial", {"users": shop["users"]})


def test_manifest_truncates_timestamp_to_seconds(shop):
    manifest_df = manifest(
        shop, "run", "tests", datetime(2025, 3, 1, 12, 0, 0, 750_000, UTC)
    )
    assert rows(manifest_df, "loaded_at") == [(datetime(2025, 3, 1, 12, tzinfo=UTC),)]


@pytest.mark.parametrize(
    "digest",
    [
        lambda tables: manifest(tables, "run", "tests").first().content_sha1,
        lambda tables: compute_content_fingerprints(tables)
        .filter("table_name = 'users'")
        .first()
        .fingerprint,
    ],
    ids=["manifest", "fingerprint"],
)
def test_digests_depend_on_content_but_not_row_order_or_partitioning(shop, digest):
    users = shop["users"]
    shifted_boundary = users.replace({"Ana": "AnaI", "Ito": "to"})
    digests = [
        digest({**shop, "users": variant})
        for variant in (users, shifted_boundary, users.union(users))
    ]
    assert len(set(digests)) == 3 and len(digests[0]) == 40
    assert (
        digest({**shop, "users": users.orderBy(F.desc("email")).repartition(3)})
        == digests[0]
    )
