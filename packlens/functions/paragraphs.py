"""Reconstructs paragraphs from text that was extracted from printed pages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import transform_with_previous
from packlens.functions.text import collapse_spaces, normalize_file_text

BULLET = "•"
# Page header and footer patterns, matched case-insensitively against whole lines.
HEADER_FOOTER_PATTERNS = (
    "Ref:.*",
    "See next page",
    "[0-9]+",
    "[0-9]+/[0-9]+",
    "Page [0-9]+",
    "Page [0-9]+ of [0-9]+",
)


def paragraphs(
    text: Column | str, furniture: Sequence[str] = HEADER_FOOTER_PATTERNS
) -> Column:
    """Split text into paragraphs, dropping headers, footers and consecutive duplicate lines.

    ``furniture`` lists the header and footer patterns. Words hyphenated across lines are rejoined.
    An empty line or a bullet starts a new paragraph; a page break within a paragraph does not.
    """
    lines = F.transform(
        F.split(normalize_file_text(text), "\n"), lambda line: collapse_spaces(line)
    )
    if furniture:
        lines = F.filter(
            lines, lambda line: ~line.rlike(rf"(?iu)\A(?:{'|'.join(furniture)})\z")
        )
    deduplicated = transform_with_previous(
        lines, lambda previous, line: F.when(~line.eqNullSafe(previous), line)
    )
    raw_paragraphs = F.split(
        F.btrim(F.array_join(deduplicated, "\n"), F.lit("\n")), f"\n\n+|\n(?={BULLET})"
    )

    def unwrap_lines(paragraph: Column) -> Column:
        return F.replace(
            F.regexp_replace(paragraph, r"(\p{L})-\n", "$1"), F.lit("\n"), F.lit(" ")
        )

    return F.transform(F.array_remove(raw_paragraphs, ""), unwrap_lines)
