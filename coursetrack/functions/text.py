"""Text cleaning expressions that stay inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the loader understands it: space, tab, line feed, carriage
# return, form feed, vertical tab and every Unicode space separator (Zs).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\p{Zs}]"

# The column width of a bare VARCHAR text column in the warehouse, in bytes.
VARCHAR_BYTES = 256


# The same characters listed out: tab, line feed, vertical tab, form feed,
# carriage return and the Unicode space separators (category Zs).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only; NULL stays NULL.

    Trimming the listed characters is a single linear scan, cheaper than a
    regular expression on every field of every record.
    """
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS)) == F.lit("")


def blank_to_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL; anything else is kept byte for byte."""
    return F.when(~is_blank(c), c)


def strip_white_space(c: Column) -> Column:
    """Remove surrounding white space (the same class as ``is_blank``)."""
    return F.regexp_replace(
        c, r"\A" + WHITE_SPACE_CLASS + r"+|" + WHITE_SPACE_CLASS + r"+\z", ""
    )


def cut_utf8(c: Column, max_bytes: int = VARCHAR_BYTES) -> Column:
    """Longest prefix of at most ``max_bytes`` UTF-8 bytes ending on a code point boundary.

    A UTF-8 character is at most four bytes, so one of the byte prefixes of
    length n, n-1, n-2 or n-3 ends on a boundary; the first of them that is
    valid UTF-8 is the answer.  Shorter text and NULL pass through.
    """
    raw = F.encode(c, "UTF-8")
    candidates = []
    for cut in range(max_bytes, max(max_bytes - 4, 0), -1):
        prefix = F.substring(raw, 1, cut).cast("string")
        candidates.append(F.when(F.is_valid_utf8(prefix), prefix))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*candidates))


def clean_text(c: Column, max_bytes: int = VARCHAR_BYTES) -> Column:
    """What a text column holds after loading: blanks are NULL, long text is cut."""
    return cut_utf8(blank_to_null(c), max_bytes)


def csv_fields(record: Column, separator: str = ",") -> Column:
    """Split one CSV record into its raw (still quoted) fields.

    Separators inside double quotes do not split.  A record whose quotes do not
    pair up yields NULL, which callers treat as a wrong field count.
    Records without any quote take a plain split.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"not a separator: {separator!r}")
    mark = f"\\x{{{ord(separator):x}}}"
    # One field: runs of ordinary characters and double-quoted segments ("" inside quotes is an
    # escaped quote).  Possessive quantifiers keep Java's regex engine from recursing on long fields.
    field = f'(?:[^{mark}"]++|"[^"]*+")*+'
    prefixed = F.concat(F.lit(separator), record)
    quoted = F.when(
        prefixed.rlike(rf"\A(?:{mark}{field})++\z"), F.regexp_extract_all(prefixed, F.lit(f"{mark}({field})"), 1)
    )
    return F.when(F.instr(record, '"') == 0, F.split(record, mark, -1)).otherwise(quoted)


def csv_unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble inner quotes."""
    quoted = field.rlike(r'\A"[\s\S]*"\z')
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def csv_quote(c: Column) -> Column:
    """Render text as one CSV field: quoted (with doubled quotes) when needed."""
    needs = c.rlike(r'[,"\r\n]') | c.rlike(r"\A\s|\s\z") | (c == F.lit(""))
    return F.when(c.isNull(), F.lit("")).when(
        needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    ).otherwise(c)


# Letters whose simple case folding differs from their lower case, and what they fold to.
FOLDED_LETTERS = ("\u00b5\u017f\u0345\u03c2\u03d0\u03d1\u03d5\u03d6\u03f0\u03f1\u03f5\u1e9b\u1fbe",
                  "\u03bcs\u03b9\u03c3\u03b2\u03b8\u03c6\u03c0\u03ba\u03c1\u03b5\u1e61\u03b9")

# Capital I with dot has no simple folding; a private character keeps it from lower-casing.
DOTTED_I, STAND_IN = "\u0130", "\uf8ff"


def fold_case(c: Column) -> Column:
    """Text after Unicode simple case folding, for case-insensitive grouping."""
    lower = F.translate(F.lower(F.translate(c, DOTTED_I, STAND_IN)), STAND_IN, DOTTED_I)
    return F.translate(lower, *FOLDED_LETTERS)
