"""Text-level helpers: UTF-8 handling and removal of the outer JSON string quoting.

JSON payloads on the broker are double-encoded: the body is one JSON string
literal whose content is the JSON document.  :func:`unquote` accepts exactly
one literal with nothing around it, not even white space, and rejects bare
JSON, trailing text, truncation, empty bodies and invalid UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The JSON reader's limit on the length of one string, lifted.
NO_LIMIT = str((1 << 31) - 1)


def utf8_text(b: Column) -> Column:
    """Binary as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(b)


def _as_pair(s: Column) -> Column:
    """Parse ``[s,1]``, for an ``s`` that :func:`_framed` accepts, as an array of strings.

    The result has two elements only if the literal is valid: wrong escapes
    and raw control characters fail the parse.
    """
    return F.from_json(F.concat(F.lit("["), s, F.lit(",1]")), "array<string>",
                       {"allowUnquotedControlChars": "false", "allowBackslashEscapingAnyCharacter": "false",
                        "allowSingleQuotes": "false", "maxStringLen": NO_LIMIT})


def _framed(s: Column) -> Column:
    """True when the first quote of ``s`` is its first character and the quote that closes it the last one.

    Escaped backslashes and quotes are taken out first, so every quote left opens or closes a literal.
    """
    bare = F.replace(F.replace(s, F.lit("\\\\")), F.lit('\\"'))
    return s.startswith('"') & (F.locate('"', bare, 2) == F.char_length(bare)) & (F.char_length(bare) >= 2)


def unquote(payload: Column) -> Column:
    """Content of a payload that is one JSON string literal, else null.

    ``payload`` is binary; it must be valid UTF-8.
    """
    s = payload.cast("string")
    pair = F.when(F.is_valid_utf8(payload) & _framed(s), _as_pair(s))
    return F.when(F.size(pair) == 2, F.get(pair, 0))
