"""UUID validation and canonical form.

Accepted forms, hex digits in any case: 32 bare hex digits; the hyphenated
8-4-4-4-12 form; that form in braces; or that form after a ``urn:uuid:``
prefix in any case.  The canonical form is lower-case and hyphenated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_H = "[0-9a-fA-F]"
_HYPHENATED = f"{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}}"
UUID_PATTERN = rf"\A(?:{_H}{{32}}|{_HYPHENATED}|\{{{_HYPHENATED}\}}|(?i:urn:uuid:){_HYPHENATED})\z"


def is_valid_uuid(s: Column) -> Column:
    """True when ``s`` is a UUID in an accepted form; null for null input."""
    return s.rlike(UUID_PATTERN)


def canonical_uuid(s: Column) -> Column:
    """Lower-case hyphenated form of a valid UUID, null otherwise."""
    hex32 = F.regexp_replace(F.lower(F.regexp_replace(s, r"(?i)\Aurn:uuid:", "")), r"[{}\-]", "")
    return F.when(
        is_valid_uuid(s),
        F.regexp_replace(hex32, r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5"))
