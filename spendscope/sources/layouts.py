"""Readers for text files whose layout varies from file to file.

Reader options apply to a whole scan, but a folder may mix JSON arrays with JSON Lines, or Unix with Windows line
endings. One parallel pass over the lines detects each file's layout, then each layout's files are scanned separately.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Matches a line that is one complete CSV record: no unclosed quotes, and no carriage return except at the end.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r][^,\r]*+)?+'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"

_FILE_PATH_COLUMN = "_metadata.file_path"

# Layouts and their reader options. LF is explicit because the CSV parser rewrites CR in fields when it auto-detects LF.
_LINES = "one record per line"
_MULTI_LINE = "records over several lines"
_MULTI_LINE_LF = "the same, ended by LF"
_LAYOUT_OPTIONS = {
    _LINES: {},
    _MULTI_LINE: {"multiLine": True},
    _MULTI_LINE_LF: {"multiLine": True, "lineSep": "\n"},
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Read RFC 4180 CSV files with a header, detecting line endings per file.

    Files with one record per line can be split across tasks. A file with a line break inside a field is not
    splittable and is read by a single task.
    """
    line = F.col("value")
    file_checks = _check_lines_per_file(
        spark.read.text(path, lineSep="\n"),
        line.contains("\r"),
        line.rlike(_CSV_RECORD_PATTERN),
    )
    layout = (
        F.when(file_checks.on_all, _LINES)
        .when(file_checks.on_first, _MULTI_LINE)
        .otherwise(_MULTI_LINE_LF)
    )
    return _scan_by_layout(
        file_checks,
        layout,
        lambda **layout_options: spark.read.options(**options, **layout_options).csv(
            path, schema
        ),
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain JSON Lines or a single array of objects. A malformed record fails the job."""
    line = F.col("value")
    file_checks = _check_lines_per_file(
        spark.read.text(path).filter(line.rlike(r"\S")),
        line.rlike(r"\A\s*+\["),
        F.lit(True),
    )
    layout = F.when(file_checks.on_first, _MULTI_LINE).otherwise(_LINES)
    return _scan_by_layout(
        file_checks,
        layout,
        lambda **layout_options: spark.read.json(
            path, schema, mode="FAILFAST", **layout_options
        ),
    )


def _check_lines_per_file(
    lines: DataFrame, first_line_check: Column, all_lines_check: Column
) -> DataFrame:
    """Return, per ``file``, whether the first line (``on_first``) and all lines (``on_all``) pass their checks."""
    numbered_lines = lines.select(
        _FILE_PATH_COLUMN,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        first_line_check,
        all_lines_check,
    )
    splits = numbered_lines.toDF(
        "file", "offset", "line_no", "on_first", "on_all"
    ).groupBy("file", "offset")

    def build_aggregations(order_column: str) -> list[Column]:
        return [
            F.min_by("on_first", order_column).alias("on_first"),
            F.bool_and("on_all").alias("on_all"),
        ]

    return (
        splits.agg(*build_aggregations("line_no"))
        .groupBy("file")
        .agg(*build_aggregations("offset"))
    )


def _scan_by_layout(
    file_checks: DataFrame, layout: Column, scan: Callable[..., DataFrame]
) -> DataFrame:
    """Union one scan per layout. File paths are collected only if layouts are mixed, so Spark can prune each scan."""
    layouts = file_checks.select("file", layout.alias("layout"))
    file_counts = dict(layouts.groupBy("layout").count().collect())
    most_common_layout = max(file_counts, key=file_counts.get, default=_LINES)
    if len(file_counts) <= 1:
        return scan(**_LAYOUT_OPTIONS[most_common_layout])
    other_layout_paths = dict(
        layouts.filter(layouts.layout != most_common_layout)
        .groupBy("layout")
        .agg(F.collect_list("file"))
        .collect()
    )
    other_scans = [
        scan(**_LAYOUT_OPTIONS[name]).filter(F.col(_FILE_PATH_COLUMN).isin(paths))
        for name, paths in other_layout_paths.items()
    ]
    main_scan = scan(**_LAYOUT_OPTIONS[most_common_layout]).filter(
        ~F.col(_FILE_PATH_COLUMN).isin(
            [path for paths in other_layout_paths.values() for path in paths]
        )
    )
    return reduce(DataFrame.union, other_scans, main_scan)
