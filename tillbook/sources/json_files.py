"""Read and write JSON Lines exports with sorted keys and explicit nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillbook.sources.files import resolve_output_path

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _with_sorted_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = sorted(data_type, key=lambda field: field.name)
        columns = (
            _with_sorted_keys(value[field.name], field.dataType).alias(field.name)
            for field in fields
        )
        return F.when(value.isNotNull(), F.struct(*columns))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _with_sorted_keys(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = F.sort_array(F.map_keys(value))
        values = F.transform(
            keys, lambda key: _with_sorted_keys(value[key], data_type.valueType)
        )
        return F.map_from_arrays(keys, values)
    return value


def to_json_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, with keys sorted at every nesting level."""
    struct_df = rows.select(F.struct("*").alias("row"))
    return struct_df.select(
        F.to_json(
            _with_sorted_keys(F.col("row"), rows.schema), _JSON_WRITE_OPTIONS
        ).alias("value")
    )


def write_json(rows: DataFrame, folder: str, name: str) -> str:
    """Write JSON Lines to `<folder>/<name>.json`, overwriting any previous export, and return the path."""
    path = resolve_output_path(rows.sparkSession, folder, f"{name}.json")
    to_json_lines(rows).write.mode("overwrite").text(path)
    return path


def read_json_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a `write_json` export."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def inspect_json_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export like `read_json_export`, adding `member_names` with each object's keys in file order."""
    parsed_df = spark.read.text(path).select(
        F.from_json("value", schema, {"mode": "FAILFAST"}).alias("row"),
        F.array_join(F.json_object_keys("value"), ",").alias("member_names"),
    )
    return parsed_df.select("row.*", "member_names")
