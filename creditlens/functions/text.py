"""Text clean-up that matches Python's string methods, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C-U+001F, as one Java regex class.
_PY_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
REPLACEMENT_CHAR = "�"


def py_strip(col: Column) -> Column:
    """``str.strip()``: remove leading and trailing white space as Python defines it."""
    return F.regexp_replace(col, rf"^{_PY_SPACE}+|{_PY_SPACE}+$", "")


def first_line(col: Column) -> Column:
    """Text before the first line feed (``str.split("\\n")[0]``)."""
    return F.substring_index(col, "\n", 1)


def one_line(col: Column) -> Column:
    """Strip, keep the first line, delete U+FFFD, strip again."""
    return py_strip(F.replace(first_line(py_strip(col)), F.lit(REPLACEMENT_CHAR), F.lit("")))
