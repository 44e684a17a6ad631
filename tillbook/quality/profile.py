"""Profile every column of a delivery, to inspect the source data before deciding how to load it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.quality.constraints import unpivot_cells, count_values
from tillbook.schema import TABLES, Tables


def profile_columns(tables: Tables) -> DataFrame:
    """Compute missing and distinct counts, string lengths and the most frequent value for each business column.

    All statistics are exact and derived from one count per distinct value. Columns of empty tables are still reported.
    """
    frequencies = count_values(unpivot_cells(tables, lambda table: table.fields))
    values_sql = ", ".join(
        f"('{name}', '{column}', 0L)"
        for name in tables
        for column in TABLES[name].columns
    )
    declared_columns = frequencies.sparkSession.sql(
        f"VALUES {values_sql} AS declared(table_name, column_name, n_rows)"
    )

    return (
        frequencies.unionByName(declared_columns, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(value IS NULL, n_rows, 0)) AS n_missing"),
            F.count("value").alias("n_distinct"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min_by(value, struct(-n_rows, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, n_rows)) AS top_count"),
        )
    )
