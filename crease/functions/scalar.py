"""Column expressions shared by the pipelines.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
WHOLE_NUMBER = r"^[+-]?\d+$"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_slot(c: Column | str, i: int) -> Column:
    """Zero-based array element, null when the array is shorter."""
    return F.get(_col(c), i)


def sorted_distinct(c: Column | str) -> Column:
    """Sorted (binary order) distinct non-null elements; empty for null."""
    arr = F.filter(_col(c), lambda x: x.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(arr)), F.array().cast("array<string>"))


def iso_date(c: Column | str) -> Column:
    """A ``yyyy-mm-dd`` text as a date; null for any other shape or an invalid day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def earliest_iso_date(c: Column | str) -> Column:
    """Earliest entry of a string array that is an ISO date."""
    return F.array_min(F.transform(_col(c), lambda d: iso_date(d)))


def latest_iso_date(c: Column | str) -> Column:
    """Latest entry of a string array that is an ISO date."""
    return F.array_max(F.transform(_col(c), lambda d: iso_date(d)))


def season_of(c: Column | str) -> Column:
    """Calendar year of a date column."""
    return F.year(_col(c))


def whole_number(c: Column | str) -> Column:
    """Trimmed text as bigint when it is a whole number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """Trimmed text as double when it is a plain decimal number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def strip_marker(c: Column | str, marker: str = "*") -> Column:
    """Remove every occurrence of ``marker`` (the not-out star of a score)."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def to_long(c: Column | str) -> Column:
    """Cast to bigint, null instead of an error for text such as ``-``."""
    return whole_number(c)


def extract_bracketed(c: Column | str) -> Column:
    """Text inside the first parenthesised group; empty string when none."""
    return F.regexp_extract(_col(c), r"\(([^)]*)\)", 1)


def remove_bracketed(c: Column | str) -> Column:
    """Remove every parenthesised group and trim the rest."""
    return F.trim(F.regexp_replace(_col(c), r"\([^)]*\)", ""))


def keep_word_chars(c: Column | str) -> Column:
    """Keep only ASCII letters, digits, ``_`` and ``-``."""
    return F.regexp_replace(_col(c), r"[^0-9A-Za-z_\-]+", "")


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def match_key(path: Column | str) -> Column:
    """Match key of a document file: its file name up to the first dot.

    Folder names may contain dots (``backup.2019``), so only the last path
    segment is considered.
    """
    return F.substring_index(file_name(path), ".", 1)


def url_param(url: Column | str, name: str) -> Column:
    """Value of a ``name=value`` parameter in a ``;``/``&``/``?`` separated url."""
    return F.regexp_extract(_col(url), rf"[?;&]{name}=([^;&#]*)", 1)


def overs_text(legal_balls: Column | str) -> Column:
    """Balls as cricket overs text: ``20`` legal balls give ``3.2``."""
    b = _col(legal_balls)
    return F.concat(F.floor(b / 6).cast("bigint").cast("string"), F.lit("."), (b % 6).cast("string"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))
