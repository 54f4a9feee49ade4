"""Column expressions over message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, decimal digits and apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"

# A handle mention: '@' not preceded by a word character, then a run of ASCII
# letters, digits and underscores.
HANDLE_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

# Characters the serving table keeps in its key columns.
SANITIZE_PATTERN = r"[^A-Za-z0-9 .]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def one_line(col: str | Column = "message") -> Column:
    """Message on one line: every line feed becomes a space; null becomes empty."""
    return F.translate(F.coalesce(_c(col), F.lit("")), "\n", " ")


def tokens(col: str | Column) -> Column:
    """Tokens of the lowercased text, in order; an empty array for null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(col), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def normal_form(col: str | Column = "message") -> Column:
    """Lowercased text with white space runs made one space and trimmed ends."""
    squeezed = F.regexp_replace(F.lower(_c(col)), r"\s+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def sanitize(col: str | Column) -> Column:
    """Keep only ASCII letters, digits, spaces and dots."""
    return F.regexp_replace(_c(col), SANITIZE_PATTERN, "")


def handles(col: str | Column = "message") -> Column:
    """Lowercased handles mentioned with '@', in order, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(HANDLE_PATTERN), 1)
    return F.transform(found, lambda h: F.lower(h))


def code_points(col: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(_c(col))
