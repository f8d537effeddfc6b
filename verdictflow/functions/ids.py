"""Deterministic ids and content hashes.

Ids that a service would draw at random are derived from a row key instead
(md5 of ``kind:key``), so retries, replays and independent re-computations
agree on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_text(hex32: Column) -> Column:
    """Write 32 hex digits as lower-case 8-4-4-4-12 UUID text."""
    h = F.lower(hex32)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def derived_uuid(kind: str, key: Column) -> Column:
    """UUID text of md5('<kind>:' + key), e.g. derived_uuid('sig', id)."""
    return uuid_text(F.md5(F.concat(F.lit(kind + ":"), key.cast("string"))))


def short_id(kind: str, key: Column) -> Column:
    """First 8 hex digits of md5('<kind>:' + key)."""
    return F.substring(F.md5(F.concat(F.lit(kind + ":"), key.cast("string"))), 1, 8)


def signature_hash(verification_id: Column, content_url: Column) -> Column:
    """Hex SHA-256 of 'verification_id|content_url' (UTF-8, no trimming)."""
    return F.sha2(F.concat(verification_id, F.lit("|"), content_url), 256)


def content_hash(content: Column) -> Column:
    """Hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(content, 256)
