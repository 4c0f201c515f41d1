"""Log a warning for each invalid message on the executor that processes it.

Spark's JSON parser detects malformed input but does not report the error position, so only the
rejected messages are parsed again in Python.
"""

import json
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.operators.parsing import (
    BAD_ENCODING,
    BAD_TYPE,
    MISSING,
    NOT_JSON,
    NOT_OBJECT,
)
from curbside.schemas import ERROR_DETAILS

log = logging.getLogger(__name__)

_ERROR_MESSAGES = {
    NOT_OBJECT: "the JSON value is not an object",
    BAD_TYPE: "passenger_count is neither null nor a 64-bit integer",
}


def annotate_and_log_rejects(rejects: DataFrame) -> DataFrame:
    """Append the `ERROR_DETAILS` columns and log each rejected message in full.

    `rejects` must have the columns `message_id`, `reason` and `data`. The executors must be able
    to import this library. A retried or recomputed task logs its warnings again.
    """
    return rejects.mapInArrow(
        _annotate_and_log_batches, StructType([*rejects.schema, *ERROR_DETAILS])
    )


def describe_error(reason: str, data: bytes | None) -> dict[str, str | int]:
    """Return a readable `error` message, plus the error position for malformed JSON."""
    if reason not in (BAD_ENCODING, NOT_JSON):
        missing_key_message = f"the key {reason.removeprefix(MISSING)} is missing"
        return {"error": _ERROR_MESSAGES.get(reason, missing_key_message)}
    try:
        json_error = _find_json_error((data or b"").decode())
    except UnicodeDecodeError as error:
        return {"error": f"not UTF-8: {error.reason} at byte {error.start}"}
    return dict(
        zip(
            ERROR_DETAILS.names,
            (str(json_error), json_error.pos, json_error.lineno, json_error.colno),
        )
    )


def _find_json_error(text: str) -> json.JSONDecodeError:
    limit_error = json.JSONDecodeError(
        "Too deeply nested, or too long a key", text, len(text)
    )
    try:
        json.loads(text, parse_int=str)
    except json.JSONDecodeError as error:
        return error
    except RecursionError:
        pass
    return limit_error


def _annotate_and_log_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = []
        for row in batch.select(["message_id", "reason", "data"]).to_pylist():
            errors.append(describe_error(row["reason"], row["data"]))
            message = (
                "rejected message %(message_id)s as %(reason)s (%(error)s): %(data)r"
            )
            log.warning(message, row | errors[-1])
        error_batch = pa.RecordBatch.from_pylist(errors, to_arrow_schema(ERROR_DETAILS))
        yield pa.record_batch(
            batch.columns + error_batch.columns,
            batch.column_names + ERROR_DETAILS.names,
        )
