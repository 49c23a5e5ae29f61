"""Cleaning and checking of recorded sign-in attempts.

An attempt log may deliver a record more than once; every copy of an
``attempt_id`` is identical, so each job counts an attempt once by keeping one
row per ``attempt_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.functions import emails
from access_audit.schemas import ATTEMPT_COLUMNS

INVALID_EMAIL = "invalid_email"
MISSING_CREDENTIALS = "missing_credentials"


def distinct_attempts(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``attempt_id``; redelivered copies collapse into one.

    The log delivers every copy of an attempt identically, so whole-row
    distinctness is distinctness of ``attempt_id``. Grouping on the row
    itself plans as a hash aggregation (a ``dropDuplicates`` on the id alone
    carries the string columns through ``first()``, which needs a sort-based
    aggregation); copies in the same input split merge map-side before the
    single shuffle. ``columns`` (which must include ``attempt_id``) narrows
    the rows first, so the Parquet scan reads only those columns. On a
    stream the deduplication state is keyed by ``attempt_id`` alone, which
    keeps the state store small.
    """
    rows = attempts.select(*(columns or ATTEMPT_COLUMNS))
    if rows.isStreaming:
        return rows.dropDuplicates(["attempt_id"])
    return rows.distinct()


def with_email_forms(attempts: DataFrame) -> DataFrame:
    """Adds ``form_value`` (what the form submits) and ``email_norm`` (after the handler's trim)."""
    form = emails.form_value(F.col("email"))
    return attempts.withColumn("form_value", form).withColumn("email_norm", emails.email_norm(F.col("form_value")))


def input_error(form_value: str = "form_value", email_norm: str = "email_norm") -> F.Column:
    """'invalid_email', 'missing_credentials' or NULL, in the order the page checks them."""
    form = F.col(form_value)
    return (
        F.when((form != F.lit("")) & ~emails.is_valid_email(form), F.lit(INVALID_EMAIL))
        .when(
            (F.col(email_norm) == F.lit("")) | ~F.coalesce(F.col("has_password"), F.lit(False)),
            F.lit(MISSING_CREDENTIALS),
        )
        .otherwise(F.lit(None).cast("string"))
    )


def with_input_errors(attempts: DataFrame) -> DataFrame:
    """Adds ``form_value``, ``email_norm`` and ``input_error``."""
    return with_email_forms(attempts).withColumn("input_error", input_error())


ERROR_TEXTS = ["auth_error", "profile_error", "exception"]


def checked_copies(attempts: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Attempts with ``input_error``, redelivered copies included.

    Removing copies moves whole rows between machines, and most of a row's bytes
    are the typed email and error texts such as stack traces. With ``keep`` only the columns that
    decide an attempt and those named in it are kept (``email_norm`` may be one). An error text not
    in ``keep`` becomes '', which still tells that there was an error.
    """
    if keep is None:
        return with_input_errors(attempts.select(*ATTEMPT_COLUMNS))
    is_set = {c: F.when(F.col(c).isNotNull(), F.lit("")) for c in ERROR_TEXTS if c not in keep}
    columns = dict.fromkeys(["attempt_id", "user_id", "input_error", *ERROR_TEXTS, *keep])
    return with_input_errors(attempts).withColumns(is_set).select(*columns)


def checked_attempts(attempts: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Distinct attempts with ``input_error``; ``keep`` as in :func:`checked_copies`."""
    if keep is None:
        return with_input_errors(distinct_attempts(attempts))
    checked = checked_copies(attempts, keep)
    return distinct_attempts(checked, checked.columns)


def normalize_emails(attempts: DataFrame) -> DataFrame:
    """Log-cleaning job: the typed email with both cleaning stages, case kept."""
    return with_email_forms(distinct_attempts(attempts, ["attempt_id", "email"])).select(
        "attempt_id", "email", "form_value", "email_norm"
    )


def validate_attempts(attempts: DataFrame) -> DataFrame:
    """Data-quality job: flags input the form or the handler would reject."""
    rows = distinct_attempts(attempts, ["attempt_id", "email", "has_password"])
    return with_input_errors(rows).select("attempt_id", "form_value", "email_norm", "input_error")


def reaches_lookup() -> F.Column:
    """True for an attempt that passes every check before the profile lookup.

    Needs ``input_error`` to be present. An empty ``exception`` or
    ``auth_error`` is still an error.
    """
    return (
        F.col("input_error").isNull()
        & F.col("exception").isNull()
        & F.col("auth_error").isNull()
        & F.col("user_id").isNotNull()
    )


def authenticated_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts that reach the profile lookup, with the ten attempt columns unchanged."""
    checked = with_input_errors(distinct_attempts(attempts))
    return checked.where(reaches_lookup()).select(*ATTEMPT_COLUMNS)


def redelivered_attempts(attempts: DataFrame) -> DataFrame:
    """Attempt ids delivered more than once, with their number of copies."""
    return (
        attempts.groupBy("attempt_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("ts").alias("ts"))
        .where(F.col("copies") >= 2)
    )
