"""Decisions for analysts, with stable tokens instead of people, devices and emails.

A token is the keyed hash (HMAC-SHA256) of a value. Without the secret it can neither be
computed from a value, not even by trying all known ids, nor turned back into one. The
secret is part of the running query only; it is in no column. Spark's event log and query
plans may show keys derived from it, so treat them as confidential.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at once


def keyed_token(value: F.Column, secret: str, purpose: str) -> F.Column:
    """HMAC-SHA256 of a string in hexadecimal; NULL for NULL. Equal values of different ``purpose`` get different tokens."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymize_decisions(decided: DataFrame, secret: str) -> DataFrame:
    """Each decision with tokens for its user, client and typed email, and without any free text.

    ``decided`` is the frame of :func:`access_audit.operators.decisions.decide`.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone compute the tokens")
    email = F.nullif(F.col("email_norm"), F.lit(""))
    return decided.select(
        "attempt_id",
        "ts",
        keyed_token(F.col("user_id"), secret, "user").alias("user_token"),
        keyed_token(F.col("client_id"), secret, "client").alias("client_token"),
        keyed_token(email, secret, "email").alias("email_token"),
        "outcome",
        "destination",
        "signed_out",
        "session_written",
    )
