"""Course-code expressions: splitting, numbers, affixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_department(full_code: Column | str) -> Column:
    """Department part of a full code: the text before its last space."""
    full = col_of(full_code)
    return F.when(full.contains(" "), F.regexp_extract(full, r"^(.*) [^ ]*$", 1))


def code_number(full_code: Column | str) -> Column:
    """Number part of a full code: the text after its last space."""
    full = col_of(full_code)
    return F.when(full.contains(" "), F.substring_index(full, " ", -1))


def course_number(code2: Column | str) -> Column:
    """Integer course number: leading and trailing letters removed, rest read
    as an integer; NULL when the rest is not an integer."""
    core = F.regexp_replace(col_of(code2), r"^[a-z]+|[a-z]+$", "")
    return F.when(core.rlike("^[0-9]+$"), core.try_cast("int"))


def join_code(code1: Column | str, code2: Column | str) -> Column:
    """Full code from department and number, separated by one space."""
    return F.concat(col_of(code1), F.lit(" "), col_of(code2))


def strip_one_prefix(code2: Column | str, prefixes: list[str]) -> Column:
    """Remove one leading prefix letter (for example ``r5a`` -> ``5a``)."""
    alternation = "|".join(prefixes)
    return F.regexp_replace(col_of(code2), f"^(?:{alternation})", "")


def cut_suffix(code2: Column | str, suffixes: list[str]) -> Column:
    """When a suffix directly follows the digits, cut everything after the
    number, keeping any prefix (``c135ac`` -> ``c135``; ``10bac`` unchanged)."""
    alternation = "|".join(suffixes)
    return F.regexp_replace(col_of(code2), f"^([a-z]*[0-9]+)(?:{alternation}).*$", "$1")


def normalize_code(c: Column | str) -> Column:
    """Codes as compared across tables: no-break spaces made spaces, lower
    case, surrounding white space removed."""
    return strip_ws(F.lower(F.translate(col_of(c), "\u00a0", " ")))


# White space as in regular expressions' \s: space, tab, newline, vertical
# tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends.

    A character-set trim, not a regular expression: it runs on every row of
    the largest tables."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove white space at the end."""
    return F.rtrim(col_of(c), F.lit(WHITE_SPACE))
