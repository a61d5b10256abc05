"""Predicates on the HTTP ``status`` column of a fetch. A null status means that no response was received."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_ok() -> Column:
    """True if the request returned HTTP 200, so the body is the requested page."""
    return expr("status <=> 200")


def is_failed() -> Column:
    """True if the request got no response or an HTTP error status."""
    return expr("status IS NULL OR status >= 400")


def is_transient() -> Column:
    """True if the failure is retryable: no response, a timeout, throttling or a server error."""
    return expr("status IS NULL OR status IN (408, 429) OR status >= 500")
