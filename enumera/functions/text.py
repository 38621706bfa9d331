"""String expressions for place names.

Python's ``str.strip`` and ``str.title`` are the conventions the registry
exports were written with.  Spark's ``trim`` removes only spaces and
``initcap`` capitalises only after a space, so both are rebuilt here from
regular expressions, keeping the work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+\z"
_RUN_WS = rf"(?U){_WS}+"
# A character that is not a cased letter ends a word for str.title().
_NOT_CASED = r"([^\p{Lu}\p{Ll}\p{Lt}])"
# Private-use marker inserted after every word-ending character, so that
# initcap (which starts words only after a space) sees a space there.
_MARK = "\ue000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove white space at both ends, like ``str.strip()``."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Turn each run of white space into one space."""
    return F.regexp_replace(_col(c), _RUN_WS, " ")


def py_title(c) -> Column:
    """Python ``str.title()``: a capital after any character that is not a
    cased letter, lower case elsewhere (``k.v. rangareddy`` -> ``K.V. Rangareddy``).
    """
    marked = F.regexp_replace(F.lower(_col(c)), _NOT_CASED, "$1" + _MARK + " ")
    return F.regexp_replace(F.initcap(marked), _MARK + " ", "")


def all_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"^[0-9]+\z")


def district_key(c) -> Column:
    """Lower-case, stripped, white-space runs collapsed: the alias lookup key."""
    return collapse_ws(py_strip(F.lower(_col(c))))


def pincode_order(c="pincode") -> list[Column]:
    """Sort terms that keep numeric order for digit strings: shorter first."""
    col = _col(c)
    return [F.length(col).asc_nulls_last(), col.asc_nulls_last()]
