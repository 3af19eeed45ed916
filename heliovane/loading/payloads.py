"""Decode the archive API's JSON responses and explode their parallel arrays into rows, entirely in the JVM."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.functions.measures import MEASURES
from heliovane.loading.sites import DEFAULT_TIMEZONE
from heliovane.session import spread, stage
from heliovane.sources.table import publish

# Maps each array column of a decoded response to its field in the payload's `hourly` object.
ARRAY_FIELDS = {"time": "time"} | {
    measure.label: measure.variable for measure in MEASURES
}

_MEASURE_ARRAYS = ", ".join(
    f"{measure.variable}: ARRAY<DOUBLE>" for measure in MEASURES
)
PAYLOAD_SCHEMA = (
    f"STRUCT<timezone: STRING, hourly: STRUCT<time: ARRAY<STRING>, {_MEASURE_ARRAYS}>>"
)

# The outcome of a request, based only on its HTTP status.
CALL_OUTCOME = "CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches from the end of the previous match to the next NaN outside a JSON string.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def _parse_body() -> Column:
    """Wrap the body of a successful response in a JSON envelope and parse it.

    Spark's parser stops after the first value, so the envelope is needed to detect trailing text. The body is the
    first element of a two-element array. The array's name and second element use a random sentinel, so a body cannot
    close the array undetected. Unquoted NaN is replaced with null first, because allowing it in the parser would
    also allow the quoted "NaN" and "Infinity".
    """
    body = f"IF(contains(body, 'NaN'), regexp_replace(body, r'{_UNQUOTED_NAN_PATTERN}', '$1null'), body)"
    envelope = f"""IF(http_status < 400, concat('{{"{_SENTINEL_FIELD}":[', {body}, ',{{"timezone":"{_SENTINEL_FIELD}"}}]}}'), NULL)"""
    return F.from_json(
        F.expr(envelope),
        f"{_SENTINEL_FIELD} ARRAY<{PAYLOAD_SCHEMA}>, unfit STRING",
        _STRICT_JSON_OPTIONS,
    )


def decode(responses: DataFrame) -> DataFrame:
    """Parse each logged response and add its `status`: 'no_answer', 'http_error', 'bad_body' or 'ok'.

    Valid responses get a null body, `timezone`, the four `ARRAY_FIELDS` (empty if missing or null) and `n_rows`, the
    length of the shortest array. All other responses keep their body and have nulls in the parsed columns.
    """
    # Wrapping the parse in a generator blocks predicate pushdown, which would parse the body again.
    parsed = spread(responses).select(
        "*", F.explode(F.array(_parse_body())).alias("parsed")
    )
    elements = f"parsed.{_SENTINEL_FIELD}"
    is_valid = f"parsed.unfit IS NULL AND size({elements}) = 2 AND get({elements}, 1).timezone = '{_SENTINEL_FIELD}'"
    unwrapped = parsed.selectExpr(
        *responses.columns, f"IF({is_valid}, {elements}[0], NULL) AS payload"
    )

    array_exprs = {
        name: f"coalesce(payload.hourly.{field}, array())"
        for name, field in ARRAY_FIELDS.items()
    }
    payload_exprs = {
        "timezone": f"coalesce(payload.timezone, '{DEFAULT_TIMEZONE}')",
        **array_exprs,
        "n_rows": "least("
        + ", ".join(f"size({array})" for array in array_exprs.values())
        + ")",
    }
    return unwrapped.selectExpr(
        *(column for column in responses.columns if column != "body"),
        "IF(payload IS NULL, body, NULL) AS body",
        f"IF(http_status < 400 AND payload IS NULL, 'bad_body', {CALL_OUTCOME}) AS status",
        *(
            f"IF(payload IS NULL, NULL, {expr}) AS {name}"
            for name, expr in payload_exprs.items()
        ),
    )


def inspect_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the `status`, timezone and array lengths of each response.

    Responses with a malformed body are published in full to `quarantine_path`.
    """
    length_exprs = {f"n_{name}": f"array_size({name})" for name in ARRAY_FIELDS}
    decoded = stage(
        decode(responses).select("*", *alias_exprs(**length_exprs)).drop(*ARRAY_FIELDS)
    )
    publish(
        decoded.filter("status = 'bad_body'").selectExpr(*responses.columns),
        quarantine_path,
    )
    return decoded.selectExpr(
        "response_id", "status", "timezone", *length_exprs, "n_rows"
    )


def flatten(decoded: DataFrame, *kept: str) -> DataFrame:
    """Explode valid responses into one reading per index `pos`, truncating to the shortest of the four arrays.

    Timestamps are not validated here. Values that overflow a double become null.
    """
    zipped = f"slice(arrays_zip({', '.join(ARRAY_FIELDS)}), 1, n_rows)"
    exploded = decoded.filter("n_rows > 0").selectExpr(
        "response_id", *kept, f"posexplode({zipped}) AS (pos, hour)"
    )
    measure_exprs = [
        f"IF(abs(hour.{m.label}) < double('inf'), hour.{m.label}, NULL) AS {m.column}"
        for m in MEASURES
    ]
    return exploded.selectExpr(
        "response_id", "pos", *kept, "hour.time AS timestamp_utc", *measure_exprs
    )
