"""Column functions that coerce extracted page text into typed values.

All of these are built-in Catalyst expressions, so they run inside
whole-stage code generation next to the scan and never call Python.
ANSI mode is assumed on: casts are guarded by a pattern and ``try_cast``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from statforge.config import CHALLENGE_MARKERS, CHALLENGE_SCAN, SITE

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` keeps NBSP and tabs)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def empty_to_null(c) -> Column:
    return F.nullif(col(c), F.lit(""))


def to_int(c, kind: str = "int") -> Column:
    """Integer of a whole string (sign and ASCII digits only), else null."""
    c = col(c)
    return F.when(c.rlike(_INT_RE), c.try_cast(kind))


def to_long(c) -> Column:
    return to_int(c, "bigint")


def to_double(c) -> Column:
    """Decimal of a whole string (sign, digits, optional point and digits), else null."""
    c = col(c)
    return F.when(c.rlike(_DEC_RE), c.try_cast("double"))


def listing_date(heading) -> Column:
    """'Results for June 14th 2025' -> DATE; null when the heading is no date."""
    t = F.regexp_replace(col(heading), r"([0-9]+)(st|nd|rd|th)", "$1")
    t = ustrip(F.replace(t, F.lit("Results for "), F.lit("")))
    return F.try_to_date(t, "MMMM d yyyy")


def digits_after(c, prefix: str) -> Column:
    """BIGINT of the digits in ``{prefix}(digits)/``, else null."""
    return F.regexp_extract(col(c), prefix + r"([0-9]+)/", 1).try_cast("bigint")


def match_id_of(url) -> Column:
    return digits_after(url, "/matches/")


def team_id_of(href) -> Column:
    return digits_after(href, "/stats/teams/")


def player_id_of(href) -> Column:
    return digits_after(href, "/stats/players/")


def absolute_url(href, site: str = SITE) -> Column:
    """Site URL of a relative link; null when the link is empty or missing."""
    h = col(href)
    return F.when(h.isNotNull() & (h != ""), F.concat(F.lit(site), h))


def sentinel(c, default: str) -> Column:
    """The site's empty filter value is stored as a named member such as 'all'."""
    return F.coalesce(empty_to_null(c), F.lit(default))


def iso_utc(ts) -> Column:
    """TIMESTAMP -> 'yyyy-MM-ddTHH:mm:ss.ffffff+00:00', in UTC whatever the session time zone.

    ``date_format`` renders in the session zone; shifting by that zone first
    makes the rendered wall clock the UTC one.
    """
    utc = F.to_utc_timestamp(col(ts), F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_instant(s) -> Column:
    """ISO-8601 text with offset -> TIMESTAMP, so stamps compare as instants."""
    return F.try_to_timestamp(col(s), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def challenge_marker(html) -> Column:
    """First bot-challenge marker found in the first characters of a page, else null.

    One search tells that a page has no marker, as nearly all pages do; only the others are searched for each.
    """
    head = F.substring(col(html), 1, CHALLENGE_SCAN)
    out = F.lit(None).cast("string")
    for m in reversed(CHALLENGE_MARKERS):
        out = F.when(F.lower(head).contains(m), F.lit(m)).otherwise(out)
    return F.when(head.rlike("(?i)" + "|".join(map(re.escape, CHALLENGE_MARKERS))), out)


def kd_pair(kd) -> tuple[Column, Column]:
    """'46-23' -> (46, 23); both null when there is no dash or either part is no integer."""
    parts = F.split(col(kd), "-", -1)
    k, d = to_int(ustrip(F.get(parts, 0))), to_int(ustrip(F.get(parts, 1)))
    ok = col(kd).contains("-") & k.isNotNull() & d.isNotNull()
    return F.when(ok, k), F.when(ok, d)
