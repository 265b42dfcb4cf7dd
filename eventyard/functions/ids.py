"""Ids of new rows.

Operators never call ``uuid()`` or ``rand()``: a text id is a digest of the row's
identity, so a rerun of the same input yields the same ids. Numbers are given in
sequence above those in use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the parts joined by a unit separator; null parts become empty."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped text id derived from the parts."""
    h = digest(*parts)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def ids_after(last_id: int) -> Column:
    """Distinct ids above ``last_id`` for the rows of one table, without moving any row.

    They are final once the rows are written; ids given later start above the
    highest of them.
    """
    return F.monotonically_increasing_id() + F.lit(last_id + 1)
