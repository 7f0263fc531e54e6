"""Text expressions: Unicode strip, blank handling and concept-label fallbacks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that text cleaning removes: every code point that Python's
# str.isspace() accepts (tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
WHITESPACE_CLASS = (
    r"[\x{09}\x{0A}\x{0B}\x{0C}\x{0D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}"
    r"\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL; other values pass through."""
    return F.nullif(c, F.lit(""))


def ustrip_or_null(c: Column | str) -> Column:
    """Strip, then turn an empty result into NULL."""
    return blank_to_null(ustrip(c))


def first_present(*cols: Column) -> Column:
    """The first value that is neither NULL nor '' (Python's ``a or b`` on text)."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def title_case(c: Column) -> Column:
    """Title case as ``str.title``: in each run of letters the first is upper-case, the rest lower.

    The text is split after every non-letter, so each piece is one letter run
    (plus the non-letter that ends it); ``initcap`` then capitalises each piece.
    """
    pieces = F.split(c, r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def concept_fallback_label(concept_id: Column) -> Column:
    """Readable label from a concept ID: text after the last '/', '_' as space, title-cased."""
    tail = F.substring_index(concept_id, "/", -1)
    return title_case(F.translate(tail, "_", " "))
