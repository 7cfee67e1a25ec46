"""Session identifiers and row digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_key(user: Column, ordinal: Column) -> Column:
    """``<user>_<ordinal>`` in decimal; a null user contributes nothing, leaving ``<ordinal>``."""
    return F.concat_ws("_", user.cast("string"), ordinal.cast("string"))


def session_id(user: Column, ordinal: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 session key."""
    return F.md5(session_key(user, ordinal))


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row in which nulls count as values.

    ``xxhash64`` skips null inputs, so each column is paired with a null flag
    to keep ``(null, 'a')`` and ``('a', null)`` apart.
    """
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.xxhash64(*parts)
