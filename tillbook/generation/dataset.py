"""Write a synthetic shop dataset as the five CSV inputs for a full refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.generation.shop import Shop
from tillbook.schema import TABLES, Tables
from tillbook.session import run_in_parallel, together
from tillbook.sources.csv_files import read_csv_export, write_csv

log = logging.getLogger(__name__)


def write_dataset(generator: Shop, out_dir: str) -> dict[str, int]:
    """Write all five tables as `<table>.csv`, overwriting existing files, and read them back to return row counts."""
    spark = generator.spark

    def write_table(name: str, df: DataFrame) -> tuple[str, int]:
        path = write_csv(df, out_dir, name)
        row_count = read_csv_export(spark, path, TABLES[name].schema).count()
        log.info("%s holds %d rows", path, row_count)
        return TABLES[name].file_name, row_count

    sales_results, users_result, products_result = together(
        spark,
        lambda: run_in_parallel(
            spark, lambda table: write_table(*table), generator.sales().items()
        ),
        lambda: write_table("users", generator.users()),
        lambda: write_table("products", generator.products()),
    )
    return dict([users_result, products_result, *sales_results])


def read_dataset(spark: SparkSession, folder: str) -> Tables:
    """Read a generated dataset's CSV tables with their declared schemas."""
    return {
        name: read_csv_export(spark, f"{folder}/{table.file_name}", table.schema)
        for name, table in TABLES.items()
    }
