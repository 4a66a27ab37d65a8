"""Reading leaves of a parsed game document (a VARIANT column).

Documents come from scraped pages, so a number may arrive as a JSON number,
as numeric text (``"7"``) or with a fraction (``7.0``). Every leaf is read as
text first and then converted with ``try_cast``, which turns anything else
(``"N/A"``, objects, booleans) into NULL instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtext(v: Column | str, path: str) -> Column:
    """The leaf at ``path`` as text: strings unquoted, numbers as written,
    objects and arrays as JSON text; NULL when missing or JSON null."""
    return F.try_variant_get(_col(v), path, "string")


def jdouble(v: Column | str, path: str) -> Column:
    """A number or numeric text as a double, else NULL."""
    return jtext(v, path).try_cast("double")


def jint(v: Column | str, path: str) -> Column:
    """A number or numeric text truncated toward zero to an int, else NULL."""
    return jdouble(v, path).try_cast("int")


def jlong(v: Column | str, path: str) -> Column:
    """An id: integral text is read exactly, other numbers are truncated."""
    t = jtext(v, path)
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").try_cast("bigint"))


def jarray(v: Column | str, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL if not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")
