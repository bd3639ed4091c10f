"""Unicode-aware text helpers. Spark's built-in ``trim`` and ``\\s`` handle only some ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex character classes; all can be used inside square brackets.
SPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
_SPOKEN_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Letters such as the micro sign and the final sigma, which match their other lowercase form only when uppercased.
_CASE_VARIANTS = {"İ": "i"} | {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.upper().lower() != letter.lower()
}


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_not_blank(text: Column | str) -> Column:
    """Check whether text contains a non-whitespace character; null for null input."""
    return trim(text) != ""


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, and trim."""
    return F.trim(F.regexp_replace(text, f"{SPACE_PATTERN}+", " "))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return find_all(text, f"[^{SPACE_PATTERN}]+")


def extract_letter_terms(text: Column | str) -> Column:
    """Lowercase text and extract its runs of letters."""
    return find_all(F.lower(text), r"\p{L}+")


def spoken_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words with punctuation removed."""
    return split_words(
        F.regexp_replace(F.lower(text), f"[^{_SPOKEN_CHARACTERS}{SPACE_PATTERN}]+", "")
    )


def normalize_spoken_word(word: Column | str) -> Column:
    """Normalize a single word as ``spoken_words`` does, also removing any whitespace."""
    return F.regexp_replace(F.lower(word), f"[^{_SPOKEN_CHARACTERS}]+", "")


def drop_byte_order_mark(text: Column | str) -> Column:
    """Remove the byte-order mark (BOM) that some editors write at the start of a UTF-8 file."""
    return F.regexp_replace(text, r"\A\ufeff", "")


def normalize_file_text(text: Column | str) -> Column:
    """Remove the byte-order mark and normalize line endings to LF."""
    return F.regexp_replace(drop_byte_order_mark(text), r"\r\n?", "\n")


def lookup_key(text: Column | str) -> Column:
    """Trim and uppercase text for use as a join key. Blank values become null, so they never match."""
    return F.nullif(F.upper(trim(text)), F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Case-fold text character by character for case-insensitive comparison, consistent with ``(?iu)``."""
    # Lowercasing a capital sigma is context-dependent, so map it explicitly.
    return F.lower(
        F.translate(
            text,
            "".join([*_CASE_VARIANTS, "Σ"]),
            "".join([*_CASE_VARIANTS.values(), "σ"]),
        )
    )


def replace_each(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_xml(text: Column | str) -> Column:
    """Escape text for use as XML element content."""
    return replace_each(text, {"&": "&amp;", "<": "&lt;", ">": "&gt;"})


def escape_xml_attribute(text: Column | str) -> Column:
    """Escape text for use in a double-quoted XML attribute."""
    return replace_each(escape_xml(text), {'"': "&quot;"})


def percent_decode(text: Column | str) -> Column:
    """Decode a path's ``%XX`` escapes, treating ``+`` as a literal. Text with an invalid escape is left unchanged."""
    return F.coalesce(F.try_url_decode(replace_each(text, {"+": "%2B"})), text)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and literal strings; null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))
