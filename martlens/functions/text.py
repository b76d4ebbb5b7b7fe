"""Display labels for snake_case names.

A label replaces underscores with spaces, then capitalises each maximal run
of letters: first letter upper case, the rest lower case. A run restarts after
any non-letter, so ``3d printers`` reads ``3D Printers`` and ``men's`` reads
``Men'S`` (Spark's ``initcap`` would give ``3d Printers``). Category labels are
finally stripped of leading and trailing white space, Unicode spaces included;
payment labels are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and runs of everything else, in order; joining them gives the input back.
_RUNS = r"(\p{L}+|\P{L}+)"
# The white-space characters removed from both ends of a category label:
# tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# information separators, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def title_words(s: Column) -> Column:
    """Underscores to spaces, then title case by letter runs (no trimming)."""
    spaced = F.translate(s, "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(s.isNotNull(), F.array_join(cased, ""))


def strip_unicode(s: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def title_label(s: Column) -> Column:
    """Full category label: ``title_words`` then ``strip_unicode``."""
    return strip_unicode(title_words(s))
