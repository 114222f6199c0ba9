"""Column expressions for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators other than the ASCII space: Unicode whitespace and U+001C to U+001F.
_SEPARATORS = (
    r"\x09-\x0D\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Printable ASCII fails the initial single-range check, so the long character class is rarely
# evaluated. This makes tokenizing several times faster than matching it at every character.
_RARE_SEPARATOR_PATTERN = f"[^ -~](?<=[{_SEPARATORS}])"

_ELLIPSIS = "..."


def tokens(text: Column | str) -> Column:
    """Split text on whitespace, preserving order, duplicates, case and punctuation."""
    return F.array_remove(
        F.split(F.regexp_replace(text, _RARE_SEPARATOR_PATTERN, " "), " "), ""
    )


def text_length(text: Column | str) -> Column:
    """Return the length in code points; null for null or empty text, so averages ignore both."""
    return F.when(F.octet_length(text) > 0, F.length(text))


def abbreviate(text: Column, width: int) -> Column:
    """Truncate text to at most ``width`` code points, ending with an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, width - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(text)
