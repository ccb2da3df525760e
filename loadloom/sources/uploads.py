"""Validate and parse uploaded CSV files. Each input row holds one file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import MEASURES, POWER, STATION
from loadloom.functions.text import csv_fields, parse_decimal, parse_integer, parse_time
from loadloom.operators.groups import (
    get_block_rows,
    named,
    spread,
    repartition_if_few_files,
)
from loadloom.operators.readings import COLUMNS_WITH_DEFAULTS, measures_with_defaults
from loadloom.sources.feeds import to_external_name

REQUIRED_COLUMNS = ("ts", POWER, STATION)
OPTIONAL_COLUMNS = (*COLUMNS_WITH_DEFAULTS, "code")

_LINE_END = r"\r?\n"

# Estimated line size. Files larger than one block of such lines are split across tasks for parsing.
_LINE_BYTES = 50
_LINES_PER_PART = 1024


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its missing columns, data line count and validation ``status``."""
    file_summaries = _with_header(uploads).select(
        "file_id",
        "file_name",
        "content",
        _missing_columns(REQUIRED_COLUMNS).alias("missing_required"),
        _missing_columns(OPTIONAL_COLUMNS).alias("missing_optional"),
        F.coalesce(F.regexp_count("content", F.lit(r"\n(?!\r?\n|\z)")), F.lit(0))
        .cast("long")
        .alias("data_lines"),
    )
    status = """
        CASE WHEN coalesce(content, '') = '' THEN 'empty'
             WHEN size(missing_required) > 0 THEN 'missing_columns'
             WHEN data_lines = 0 THEN 'no_rows'
             ELSE 'ok' END AS status"""
    return file_summaries.selectExpr(
        "file_id",
        "file_name",
        status,
        "missing_required",
        "missing_optional",
        "data_lines",
    )


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, skipping files that lack required columns.

    Invalid lines get a rejection ``reason`` and keep their raw text in ``line``; both are null for valid lines.
    """
    columns = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    column_indexes = {
        f"{name}_at": (F.array_position("header", to_external_name(name)) - 1).cast(
            "int"
        )
        for name in columns
    }
    files = _with_header(uploads).where(F.size(_missing_columns(REQUIRED_COLUMNS)) == 0)
    files = files.select(
        "file_id", "content", F.size("header").alias("width"), *named(column_indexes)
    )
    is_large = (
        F.octet_length("content") > get_block_rows(uploads.sparkSession) * _LINE_BYTES
    )
    small_file_lines = _extract_data_lines(
        repartition_if_few_files(files.where(~is_large), "file_id")
    )
    large_file_lines = spread(
        _extract_data_lines(files.where(is_large)),
        "file_id",
        F.expr(f"index div {_LINES_PER_PART}"),
    )
    lines = small_file_lines.unionByName(large_file_lines)

    def get_field(name: str) -> Column:
        return F.trim(F.get("fields", f"{name}_at"))

    parsed_df = lines.withColumn("fields", csv_fields("line")).withColumns(
        {
            STATION: get_field(STATION),
            "ts": parse_time(get_field("ts")),
            **{name: parse_decimal(get_field(name)) for name in MEASURES},
            "code": parse_integer(get_field("code")),
        }
    )
    reason = f"""
        CASE WHEN size(fields) != width THEN 'field_count'
             WHEN {STATION} = '' THEN 'empty_station'
             WHEN ts IS NULL THEN 'bad_ts' END"""
    measures = measures_with_defaults(
        {name: F.expr(f"{name}_at >= 0") for name in COLUMNS_WITH_DEFAULTS}
    )
    return parsed_df.withColumns({**measures, "reason": F.expr(reason)}).selectExpr(
        "file_id",
        "index + 1 AS line_no",
        STATION,
        "ts",
        *measures,
        "reason",
        "if(reason IS NULL, null, line) AS line",
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", F.posexplode(F.split("content", _LINE_END)).alias("index", "line")
    )
    return lines.drop("content").where("index > 0 AND line != ''")


def _with_header(uploads: DataFrame) -> DataFrame:
    first_line = F.regexp_extract(
        "content", rf"\A\x{{FEFF}}?([^\n]*?)(?:{_LINE_END}|\z)", 1
    )
    return uploads.withColumn("header", csv_fields(F.coalesce(first_line, F.lit(""))))


def _missing_columns(names: tuple[str, ...]) -> Column:
    return F.array_except(F.lit([to_external_name(name) for name in names]), "header")
