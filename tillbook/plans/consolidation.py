"""Consolidate CSV part files with different column layouts into the five uniform inputs of a full refresh."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.full_refresh import resolve_input_paths
from tillbook.schema import Table
from tillbook.session import run_in_parallel
from tillbook.sources.csv_files import read_csv_export, write_csv
from tillbook.sources.csv_inputs import scan_csv_input
from tillbook.sources.files import replacing_together, create_small_dataframe

_FILE_LOG = "file_log"
_FILE_LOG_SCHEMA = (
    "table_name string, file_name string, records bigint, set_aside_because string"
)


def consolidate_csv_parts(
    spark: SparkSession, source_dir: str, out_dir: str
) -> DataFrame:
    """Merge the files in each `<table>.csv` of `source_dir` into `<table>.csv` of `out_dir`, and return the log.

    Fields are mapped to columns using each file's header; values are not modified or validated. A file that is not
    UTF-8, has no header or has malformed quoting anywhere is skipped entirely, because its record boundaries are
    unreliable. `file_log.csv` lists each file's record count or the reason it was skipped. Existing outputs are
    replaced only after all six new ones are written.
    """
    paths = resolve_input_paths(spark, source_dir)
    outputs = [*(table.file_name for table in paths), f"{_FILE_LOG}.csv"]
    with replacing_together(spark, out_dir, outputs) as staging_dir:

        def consolidate_table(table: Table) -> list[tuple]:
            scanned = scan_csv_input(spark, paths[table], table, whole_files=True)
            write_csv(scanned.records.select(table.columns), staging_dir, table.name)
            return [
                (table.name, file.name, file.data_records, file.fault)
                for file in scanned.files
            ]

        log_entries = [
            entry
            for entries in run_in_parallel(spark, consolidate_table, paths)
            for entry in entries
        ]
        write_csv(
            create_small_dataframe(spark, log_entries, _FILE_LOG_SCHEMA),
            staging_dir,
            _FILE_LOG,
        )
    return read_csv_export(spark, f"{out_dir}/{_FILE_LOG}.csv", _FILE_LOG_SCHEMA)
