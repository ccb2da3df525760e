"""Forecast requests: a station id and a JSON body ``{"data": [{"ts": ..., "total_active_power": ...}, ...]}``.

Most bodies are *plain*: the declared types fit all their values and leave no doubt about their keys. The values of
the others are read as variants, at several times the cost. That tells a missing key from a JSON null and a number
from text, and one bad value spoils no other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import MEASURES, POWER, STATION, STEPS_PER_WEEK
from loadloom.functions.numbers import finite
from loadloom.functions.text import parse_time
from loadloom.operators.groups import join_group_stats, named, repartition_if_few_files
from loadloom.operators.readings import COLUMNS_WITH_DEFAULTS, measures_with_defaults
from loadloom.sources.feeds import to_external_name

# Rejection codes and the error messages returned to the client.
MESSAGES = {
    "no_model": "No model has been trained for this station",
    "missing_data": "The body is not a JSON object with an array under 'data'",
    "missing_ts": "No record has the key 'ts'",
    "missing_power": f"No record has the key '{POWER}'",
    "bad_ts": "A record's 'ts' is missing or not a valid time",
    "bad_power": f"'{POWER}' must be a number",
    "insufficient_history": f"At least {STEPS_PER_WEEK} records are needed",
}

_RECORD = ", ".join(
    f"{to_external_name(name)}: variant" for name in ("ts", *MEASURES, "code")
)
_TYPES = {"ts": "string", **dict.fromkeys(MEASURES, "double"), "code": "int"}
_PLAIN_RECORD = ", ".join(
    f"{to_external_name(name)}: {dtype}" for name, dtype in _TYPES.items()
)
_REPORTED_KEYS = ("ts", *MEASURES)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each body into ``data``, an array of typed records that is null if the body is malformed.

    ``has_<name>`` is true if any record has that key. ``has_other_power`` flags non-numeric total power values.
    """
    # The parser ignores anything after the first JSON value. To detect trailing content, append the body's hash as
    # a sentinel, which the body cannot forge, and accept the body only if the sentinel is the next value.
    with_marker = repartition_if_few_files(requests, "request_id").withColumn(
        "marker", F.xxhash64("body")
    )
    wrapped_body = F.expr("""'[' || body || ', {"marker": ' || marker || '}]'""")
    wrapped = _with_plain_records(with_marker).withColumn(
        "framed", F.when(F.isnull("plain"), wrapped_body)
    )
    # Variants reject duplicate keys, which JSON allows. Fall back to a slower parser that keeps the last value.
    fallback = F.from_json(
        "framed", "array<struct<data: array<string>, marker: long>>", _STRICT_JSON
    )
    parsed = wrapped.withColumn("parsed", F.try_parse_json("framed"))
    parsed = parsed.withColumn("lenient", F.when(F.isnull("parsed"), fallback))
    variant_records = F.when(
        F.try_variant_get("parsed", "$[1].marker", "long") == F.col("marker"),
        F.try_variant_get("parsed", "$[0].data", f"array<struct<{_RECORD}>>"),
    ).when(
        F.get("lenient", 1)["marker"] == F.col("marker"),
        F.transform(
            F.get("lenient", 0)["data"],
            lambda record_json: F.from_json(record_json, f"struct<{_RECORD}>"),
        ),
    )
    flags = {
        f"has_{name}": F.coalesce(_has_value(F.col("plain"), name), _has_key(name))
        for name in _REPORTED_KEYS
    }
    has_non_numeric_power = F.exists(
        "data", lambda record: ~_is_number_or_null(record[POWER])
    )
    flags["has_other_power"] = F.isnull("plain") & has_non_numeric_power
    typed_records = F.coalesce(
        F.transform("plain", _parse_plain_record),
        F.transform("data", _parse_variant_record),
    )
    raw_df = parsed.select(
        "request_id", STATION, "plain", variant_records.alias("data")
    )
    return raw_df.select(
        "request_id", STATION, *named(flags), typed_records.alias("data")
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode requests into one typed reading per record. Defaults apply only to keys absent from the whole request."""
    exploded = parsed.select(
        "*", F.posexplode_outer("data").alias("index", "record")
    ).where("index IS NOT NULL")
    measures = measures_with_defaults(
        {name: F.col(f"has_{name}") for name in COLUMNS_WITH_DEFAULTS}
    )
    flattened = exploded.select("*", "record.*")
    return flattened.select(
        "request_id", F.expr("index + 1 AS record_no"), STATION, "ts", *named(measures)
    )


def validate_requests(
    parsed: DataFrame, models: DataFrame, lenient: bool = False
) -> DataFrame:
    """Return each request's ``records`` count and ``status``: 'ok' or the first matching code in ``MESSAGES``.

    Any non-numeric total power value rejects the request. With ``lenient``, one valid value is enough.
    """
    error_code = (
        F.when(F.isnull("data"), "missing_data")
        .when(~F.col("has_ts"), "missing_ts")
        .when(~F.col(f"has_{POWER}"), "missing_power")
        .when(F.exists("data.ts", F.isnull), "bad_ts")
        .when(
            (
                F.forall(f"data.{POWER}", F.isnull)
                if lenient
                else F.col("has_other_power")
            ),
            "bad_power",
        )
        .when(F.size("data") < STEPS_PER_WEEK, "insufficient_history")
    )
    validated = parsed.select(
        "request_id",
        STATION,
        error_code.alias("fault"),
        F.array_size("data").alias("records"),
    )
    stations_with_model = (
        models.select(STATION).distinct().withColumn("has_model", F.lit(True))
    )
    return join_group_stats(
        validated, stations_with_model, "request_id", how="left"
    ).selectExpr(
        "request_id",
        STATION,
        "if(has_model, coalesce(fault, 'ok'), 'no_model') AS status",
        "records",
    )


def _with_plain_records(df: DataFrame) -> DataFrame:
    """Add a ``plain`` column with the fast-path records, or null if the body needs variant parsing."""
    marker = F.expr("""'{"marker": ' || marker || '}'""")
    wrapped_body = F.concat(
        F.lit('{"parts": ['),
        marker,
        F.lit(", "),
        "body",
        F.lit(", "),
        marker,
        F.lit("]}"),
    )
    schema = f"parts array<struct<data: array<struct<{_PLAIN_RECORD}>>, marker: long>>, misfit string"
    options = _STRICT_JSON | {"columnNameOfCorruptRecord": "misfit"}
    parsed = df.withColumn("read", F.from_json(wrapped_body, schema, options))
    prefix, payload, suffix = (F.get("read.parts", index) for index in range(3))
    is_plain = (
        F.isnull("read.misfit")
        & (prefix["marker"] == F.col("marker"))
        & (suffix["marker"] == F.col("marker"))
    )
    # An all-null key is provably absent only if the body has neither its name nor a Unicode escape that could encode it.
    body = F.col("body")
    for name in _REPORTED_KEYS:
        is_plain &= _has_value(payload["data"], name) | ~(
            body.contains(f'"{to_external_name(name)}"') | body.contains("\\u")
        )
    return parsed.withColumn("plain", F.when(is_plain, payload["data"])).drop("read")


def _has_value(plain: Column, name: str) -> Column:
    return F.exists(plain[to_external_name(name)], F.isnotnull)


def _parse_plain_record(plain: Column) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, matching variant parsing.
    measures = {name: finite(plain[to_external_name(name)]) + 0.0 for name in MEASURES}
    return F.struct(
        *named({"ts": parse_time(plain["ts"]), **measures, "code": plain["code"]})
    )


def _parse_variant_record(record: Column) -> Column:
    code = F.when(
        F.schema_of_variant(record["code"]) == "BIGINT",
        F.try_variant_get(record["code"], "$", "int"),
    )
    measures = {
        name: _variant_to_double(record[to_external_name(name)]) for name in MEASURES
    }
    return F.struct(
        *named({"ts": _variant_to_timestamp(record["ts"]), **measures, "code": code})
    )


def _has_key(name: str) -> Column:
    return F.expr(
        f"exists(data, record -> record.{to_external_name(name)} IS NOT NULL)"
    )


def _is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def _is_number_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value) | _is_number(value)


def _variant_to_double(value: Column) -> Column:
    return F.when(_is_number(value), finite(F.try_variant_get(value, "$", "double")))


def _variant_to_timestamp(value: Column) -> Column:
    return parse_time(F.try_variant_get(value, "$", "string"))
