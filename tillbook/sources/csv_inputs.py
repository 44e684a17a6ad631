"""Read third-party CSV. An input is a UTF-8 file or a folder of such files, each with a header row.

Files are read as text lines so that even a single large file can be split across tasks. Lines with an odd number
of quotes alternately open and close multiline records. An initial scan counts these lines per file block. Only
blocks that contain such a line, or start inside a multiline record, are shuffled to reassemble their records.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.csv_text import (
    has_malformed_quoting,
    has_odd_quotes,
    has_valid_quoting,
    split_fields,
)
from tillbook.schema import Table
from tillbook.sources.scratch import materialize

MAX_RECORD_BYTES = 64 * 2**20
"""Approximate number of bytes after which an open quote is treated as unterminated."""

MAX_HEADER_CHARACTERS = 2**16

NOT_UTF8 = "not_utf8"
NO_HEADER = "no_header"
BROKEN_QUOTING = "broken_quoting"

_BLOCK_KEYS = ["file", "block"]
_STRIP_CR_SQL = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
_HEADER_SQL = f"left({_STRIP_CR_SQL}, {MAX_HEADER_CHARACTERS})"


class UnreadableCsv(ValueError):
    """Raised when an input cannot be parsed into a header and records."""


class MultilineBlock(NamedTuple):
    """A block containing part of a multiline record, with the quote state carried over from the file's prior blocks."""

    block: int
    odd_before: int
    open_bytes: int


@dataclass
class CsvFile:
    """Metadata for one input file. `key` matches the records' `file` column, and is None for an empty file.

    `records` and `broken_records` include the header, and are only counted when scanning with `whole_files`.
    """

    name: str
    key: int | None = None
    is_utf8: bool = True
    header: str = ""
    header_position: int | None = None
    wrapped_blocks: list[MultilineBlock] = field(default_factory=list)
    plain_blocks: int = 0
    records: int = 0
    broken_records: int = 0

    @property
    def fault(self) -> str | None:
        """The reason the file's records cannot be mapped to columns, or None if they can."""
        if not self.is_utf8:
            return NOT_UTF8
        if not has_valid_quoting(self.header):
            return BROKEN_QUOTING
        if not (0 < len(self.header) < MAX_HEADER_CHARACTERS and self.column_names()):
            return NO_HEADER
        return BROKEN_QUOTING if self.broken_records else None

    @property
    def header_runs_on(self) -> bool:
        """Whether `header` ends inside a quoted column name and may continue on the next line."""
        return has_valid_quoting(self.header + '"')

    @property
    def data_records(self) -> int:
        """The number of data records the file yields when scanning with `whole_files`."""
        return 0 if self.fault else max(self.records - 1, 0)

    def add_tallies(self, counts: Row) -> None:
        self.records += counts.records
        self.broken_records += counts.broken_records

    def column_names(self) -> list[str]:
        """Parse the header. Return an empty list if it has an unquoted line break, as with CR line endings."""
        try:
            return next(csv.reader([self.header]))
        except csv.Error:
            return []


@dataclass(frozen=True)
class CsvInput:
    """An input's file metadata and its records as `(file, <table columns as strings>, broken_record)`."""

    path: str
    files: list[CsvFile]
    records: DataFrame

    def readable_records(self) -> DataFrame:
        """Return `records` without the `file` column.

        Raises `UnreadableCsv` if the input is empty, or a non-empty file is not UTF-8 or has no header.
        """
        for file in [file for file in self.files if file.key is not None] or [
            CsvFile("")
        ]:
            if file.fault in (NOT_UTF8, NO_HEADER):
                reason = "is not UTF-8" if file.fault == NOT_UTF8 else "has no header"
                raise UnreadableCsv(f"{self.path}: {file.name or 'the input'} {reason}")
        return self.records.drop("file")


def scan_csv_input(
    spark: SparkSession, path: str, table: Table, whole_files: bool = False
) -> CsvInput:
    """Map each file's records to the columns of `table` using that file's header.

    Unknown columns, extra fields and empty lines are ignored. For duplicate column names, the last is used. Missing
    columns get their declared default, or null. A record with malformed quoting has its raw text in `broken_record`
    and no parsed values. Invalid files yield no records, except that a malformed header is returned as a broken record.

    With `whole_files`, each file is all-or-nothing: records are counted, and any malformed one invalidates the file.
    """
    text = spark.read.text(path, lineSep="\n")
    lines = _index_lines(text)
    files = _inspect_blocks(lines, counted=whole_files)
    candidate_files = (
        [file for file in files if not file.fault or file.header_runs_on]
        if whole_files
        else files
    )
    if any(file.wrapped_blocks for file in candidate_files):
        reassembled_df, plain_df = _reassemble_records(lines, candidate_files)
        if whole_files:
            reassembled_df = materialize(reassembled_df)
        if whole_files or any(file.header_runs_on for file in candidate_files):
            _inspect_multiline_records(
                reassembled_df, candidate_files, counted=whole_files
            )
        lines = (
            reassembled_df.union(plain_df)
            if any(file.plain_blocks for file in candidate_files)
            else reassembled_df
        )
    files_to_parse = (
        [file for file in files if not file.fault] if whole_files else files
    )
    input_names = {unquote(uri.rpartition("/")[2]) for uri in text.inputFiles()}
    empty_files = [
        CsvFile(name) for name in sorted(input_names - {file.name for file in files})
    ]
    return CsvInput(
        path, files + empty_files, _parse_records(lines, files_to_parse, table)
    )


def read_csv_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Scan an input with `scan_csv_input` and return its readable records."""
    return scan_csv_input(spark, path, table).readable_records()


def _in_predicate(column: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in values)
    return f"{column} IN ({literals})" if literals else "false"


def _index_lines(text: DataFrame) -> DataFrame:
    """Return `(file, block, name, position, line, odd, utf8)`, with blocks and positions stable across evaluations."""
    lines = text.select(
        F.expr("xxhash64(_metadata.file_path) AS file"),
        F.expr("_metadata.file_block_start AS block"),
        F.expr("if(_metadata.file_block_start = 0, _metadata.file_name, NULL) AS name"),
        F.expr("monotonically_increasing_id() AS position"),
        F.expr("value AS line"),
        has_odd_quotes("value").alias("odd"),
        F.expr("is_valid_utf8(value) AS utf8"),
    )
    # Spark recomputes file splits for each job from the available cores. A round trip through a JVM RDD pins them.
    spark = text.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.javaRDD(), lines._jdf.schema()),
        spark,
    )


def _record_count_aggregates(counted: bool) -> list[Column]:
    """Build the `records` and `broken_records` aggregates over complete records. Both are zero unless `counted`."""
    conditions = {
        "records": ~F.col("line").isin("", "\r"),
        "broken_records": has_malformed_quoting(_STRIP_CR_SQL),
    }
    return [
        (F.count_if(condition) if counted else F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def _inspect_blocks(lines: DataFrame, counted: bool) -> list[CsvFile]:
    """Build metadata for the non-empty files from per-block statistics.

    Collects one row per block to the driver, which is comparable to what Spark already tracks for each block.
    """
    agg_exprs = [
        "min(position) AS position",
        "first(name) AS name",
        f"min_by({_HEADER_SQL}, position) FILTER (WHERE block = 0) AS header",
        "count_if(odd) AS odd_lines",
        "every(utf8) AS utf8",
        "sum(octet_length(line) + 1) AS bytes",
    ]
    blocks_by_file: dict[int, list[Row]] = defaultdict(list)
    for block in sorted(
        lines.groupBy(*_BLOCK_KEYS)
        .agg(*map(F.expr, agg_exprs), *_record_count_aggregates(counted))
        .collect()
    ):
        blocks_by_file[block.file].append(block)

    files = []
    for key, blocks in blocks_by_file.items():
        first = blocks[0]
        is_utf8 = all(block.utf8 for block in blocks)
        file = CsvFile(unquote(first.name), key, is_utf8, first.header, first.position)
        odd_lines = 0
        open_bytes = 0
        for block in blocks:
            if block.odd_lines or odd_lines % 2:
                file.wrapped_blocks.append(
                    MultilineBlock(block.block, odd_lines, open_bytes)
                )
                open_bytes = 0 if block.odd_lines else open_bytes + block.bytes
            else:
                file.plain_blocks += 1
                file.add_tallies(block)
            odd_lines += block.odd_lines
        files.append(file)
    return files


def _inspect_multiline_records(
    records: DataFrame, files: list[CsvFile], counted: bool
) -> None:
    """Update `files` in place with the complete headers and record counts from their multiline blocks."""
    files_by_key = {file.key: file for file in files}
    is_header = _in_predicate(
        "position", (file.header_position for file in files if file.header_runs_on)
    )
    header = F.expr(f"if({is_header}, {_HEADER_SQL}, NULL) AS header")
    for stats in (
        records.groupBy("file", header)
        .agg(*_record_count_aggregates(counted))
        .collect()
    ):
        file = files_by_key[stats.file]
        file.header = stats.header or file.header
        file.add_tallies(stats)


def _reassemble_records(
    lines: DataFrame, files: list[CsvFile]
) -> tuple[DataFrame, DataFrame]:
    """Return the reassembled records of multiline blocks and the unshuffled records of all other blocks.

    Both DataFrames have one `(file, position, line)` row per record. An oversized record is truncated to its first
    line, whose unterminated quote then marks it as malformed.
    """
    values_sql = ", ".join(
        "({}L, {}L, {}L, {}L)".format(f.key, *block)
        for f in files
        for block in f.wrapped_blocks
    )
    blocks = F.broadcast(
        lines.sparkSession.sql(f"VALUES {values_sql}").toDF(
            "file", *MultilineBlock._fields
        )
    )
    # Single-line and multiline records need different columns of `blocks`. Join those last so both can share a scan.
    multiline_df = (
        lines.join(blocks, _BLOCK_KEYS, "left_semi")
        .repartition(*_BLOCK_KEYS)
        .join(blocks, _BLOCK_KEYS)
    )

    window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("open_bytes") + F.zeroifnull(
        F.sum(F.octet_length("line") + 1).over(window)
    )
    start_offset = F.zeroifnull(
        F.max(F.when(F.col("odd"), F.col("offset"))).over(window)
    )
    indexed_df = multiline_df.withColumns(
        {"n": F.col("odd_before") + F.count_if("odd").over(window), "offset": offset}
    )
    indexed_df = indexed_df.withColumn(
        "too_far",
        F.expr("n % 2 = 1") & (F.col("offset") - start_offset > MAX_RECORD_BYTES),
    )
    reassembled_df = (
        indexed_df.filter("odd OR n % 2 = 1")
        .groupBy("file", F.expr("n DIV 2"))
        .agg(
            F.expr(
                "sort_array(collect_list(if(too_far, NULL, struct(block, position, line)))) AS parts"
            ),
            F.expr("any(too_far) AS cut"),
        )
        .selectExpr(
            "file",
            "parts[0].position",
            r"if(cut, parts[0].line, array_join(parts.line, '\n'))",
        )
    )
    records = (
        indexed_df.filter("NOT odd AND n % 2 = 0")
        .select("file", "position", "line")
        .union(reassembled_df)
    )
    return records, lines.join(blocks, _BLOCK_KEYS, "left_anti").select(records.columns)


def _parse_records(lines: DataFrame, files: list[CsvFile], table: Table) -> DataFrame:
    """Split data records into fields and map them to columns using each file's header layout."""
    keys_by_layout = defaultdict(list)
    for file in (file for file in files if not file.fault):
        field_indexes = {name: index for index, name in enumerate(file.column_names())}
        keys_by_layout[tuple(field_indexes.get(name) for name in table.columns)].append(
            file.key
        )
    layout_cases = "".join(
        f"WHEN {_in_predicate('file', keys)} THEN {i} "
        for i, keys in enumerate(keys_by_layout.values())
    )

    def build_column_sql(index: int) -> str:
        name = table.fields[index].name
        default = table.fields[index].default
        default_sql = "string(NULL)" if default is None else f"'{default}'"
        exprs = [
            default_sql if layout[index] is None else f"get(fields, {layout[index]})"
            for layout in keys_by_layout
        ]
        return f"elt(layout_no + 1, {', '.join(exprs or [default_sql])}) AS {name}"

    is_header = _in_predicate("position", (file.header_position for file in files))
    is_broken_header = _in_predicate(
        "position",
        (file.header_position for file in files if file.fault == BROKEN_QUOTING),
    )
    return (
        lines.selectExpr("file", "position", f"{_STRIP_CR_SQL} AS record")
        .withColumn(
            "layout_no", F.expr(f"CASE {layout_cases} WHEN true THEN int(NULL) END")
        )
        .filter(
            f"(record != '' AND layout_no IS NOT NULL AND NOT {is_header}) OR {is_broken_header}"
        )
        .withColumn(
            "fields", F.when(F.col("layout_no").isNotNull(), split_fields("record"))
        )
        .selectExpr(
            "file",
            *map(build_column_sql, range(len(table.fields))),
            "if(fields IS NULL, record, NULL) AS broken_record",
        )
    )
