"""Test that every query with a plain SQL equivalent returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from tests.frames import SMALL_DATA_CONF
from tillbook.plain_sql import statements
from tillbook.session import (
    BROADCAST_KEYS,
    HOT_GROUP_ROWS,
    LEDGER_SCAN_BYTES,
    PAIR_TILE_SIZE,
)

PACKAGES = [
    f"tillbook.{name}"
    for name in ("streaming", "graphs", "plans", "analytics", "quality", "sources")
]
CASES = {
    name: (getattr(import_module(f"{package}.queries"), name), sql)
    for package in PACKAGES
    for name, sql in statements(package).items()
}

# Low thresholds force the edge-case data through the code paths for hot keys and tables too large to broadcast.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS.key: 5,
    PAIR_TILE_SIZE.key: 2,
    BROADCAST_KEYS.key: 10,
    LEDGER_SCAN_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def comparisons(
    request, spark, settings, data_root, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, since a single comparison underutilizes Spark."""
    data_dir, conf_overrides = {
        "supplied": (f"{data_root}/sf0.001", {}),
        "awkward": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, SMALL_DATA_CONF),
    }[request.param]
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        query, sql = CASES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    with settings(conf_overrides), ThreadPoolExecutor(max_workers=6) as pool:
        names = [
            params["name"]
            for params in selected_params
            if params["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_plain_sql(comparisons, name):
    comparisons[name].result()
