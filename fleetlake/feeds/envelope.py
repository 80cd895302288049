"""Response envelope parsing shared by the vehicle and route APIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from fleetlake.functions.json_text import is_object, parse_object

# The APIs wrap every response in an object under this top-level key.
ENVELOPE = "bustime-response"
UNKNOWN_ERROR = "Unknown error"
MIN_HTTP_ERROR_STATUS = 400


def parse_response(body: Column, *fields: str) -> Column:
    """Parse a response's ``error`` list and the given DDL ``fields``; return null if malformed."""
    fields_ddl = ", ".join([*fields, "error: array<struct<msg: string>>"])
    return parse_object(body, f"`{ENVELOPE}` struct<{fields_ddl}>")


def error_message(answer: Column) -> Column:
    """Return the first error message of a parsed response, or null if it has no error list."""
    errors = answer[ENVELOPE]["error"]
    return when(errors.isNotNull(), coalesce(get(errors, 0)["msg"], lit(UNKNOWN_ERROR)))


def request_succeeded() -> Column:
    """Check whether a poll's ``http_status`` indicates success."""
    return col("http_status") < MIN_HTTP_ERROR_STATUS


def is_accepted() -> Column:
    """Check whether a poll succeeded and returned a JSON object, even an error payload."""
    return request_succeeded() & is_object(col("body"))
