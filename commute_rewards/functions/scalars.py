"""Scalar expressions shared by the operators.

Each function returns a Spark Column, so it runs inside whole-stage codegen on
the executors; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, functions as F

# A standalone run of exactly five decimal digits of any script: not touching a
# letter, another digit or an underscore on either side.
POSTAL_CODE_PATTERN = r"(?<![\p{L}\p{Nd}_])\p{Nd}{5}(?![\p{L}\p{Nd}_])"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
FRENCH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

WHITE_SPACE_OR_ACCENT = r"[\s\p{Z}\p{M}]"


def _letters_with_accents() -> dict[str, str]:
    """Letters that Unicode holds as one character with its accents, and the letter without them."""
    found = {}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and all(unicodedata.combining(a) for a in accents):
            found[letter] = base
    return found


ACCENTED = _letters_with_accents()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_id(c) -> Column:
    """True when an employee ID is missing or only white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def postal_code(address) -> Column:
    """First standalone five-digit run of an address, NULL if there is none."""
    return F.regexp_substr(_col(address), F.lit(POSTAL_CODE_PATTERN))


def parse_typed_date(text) -> Column:
    """Read a typed date as YYYY-MM-DD or DD/MM/YYYY after trimming white space.

    Only those exact digit counts are accepted and the date must exist on the
    calendar; anything else, including spreadsheet serials, gives NULL.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(FRENCH_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
    )


def rounded_salary(salary) -> Column:
    """Gross salary rounded half up to cents, stored as decimal(10,2)."""
    return F.round(_col(salary), 2).try_cast("decimal(10,2)")


def haversine_km(lat, lon, lat0: float, lon0: float, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km from (lat, lon) to a fixed point, to 2 decimals.

    The haversine term is capped at 1 so rounding noise cannot push ``asin``
    out of its domain. NULL coordinates give NULL.
    """
    phi1, phi2 = F.radians(_col(lat)), F.radians(F.lit(lat0))
    dphi = phi2 - phi1
    dlmb = F.radians(F.lit(lon0)) - F.radians(_col(lon))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.round(F.lit(2 * radius_km) * F.asin(F.sqrt(h)), 2)


def one_decimal(x) -> Column:
    """A double printed with one decimal from its exact binary value (12.35 gives 12.3)."""
    return F.regexp_replace(F.format_number(_col(x).cast("double"), 1), ",", "")


def duration_text(seconds) -> Column:
    """Elapsed seconds as ``1h16`` from an hour up, else ``30 min``; NULL reads as 0."""
    s = F.coalesce(_col(seconds).cast("long"), F.lit(0))
    hours = F.floor(s / 3600)
    minutes = F.floor((s % 3600) / 60)
    return F.when(hours >= 1, F.format_string("%dh%02d", hours, minutes)).otherwise(
        F.concat(minutes.cast("string"), F.lit(" min")))


def pseudo_id(employee_id) -> Column:
    """First 16 hex characters of the unsalted SHA-256 of the ID: pseudonymous, not anonymous."""
    return F.substring(F.sha2(_col(employee_id), 256), 1, 16)


def text_token(c) -> Column:
    """Text field as printed in a fingerprint: NULL prints ``None``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def salary_token(salary) -> Column:
    """Salary as printed in a fingerprint.

    A two-decimal amount drops one trailing zero, so 50000.00 prints 50000.0 and
    41236.50 prints 41236.5; a missing salary prints ``nan``.
    """
    text = _col(salary).cast("decimal(10,2)").cast("string")
    return F.coalesce(F.regexp_replace(text, "0$", ""), F.lit("nan"))


def completed_years(start, as_of: dt.date) -> Column:
    """Whole calendar years from a date to ``as_of``, truncated toward zero.

    Someone born on 29 February completes a year on 1 March in other years.
    """
    return F.timestamp_diff("YEAR", _col(start), F.lit(as_of)).cast("int")


def typed_alike(text) -> Column:
    """A form that texts share if they differ only in white space, accents and case."""
    bare = F.regexp_replace(_col(text), WHITE_SPACE_OR_ACCENT, "")
    return F.lower(F.translate(bare, "".join(ACCENTED), "".join(ACCENTED.values())))
