"""Object names and exported file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object name suffix and destination for each kind of stored record.
REQUEST_SUFFIX = "_request.json"
SAMPLE_SUFFIX = "_sample.json"
CLINICAL_SUFFIX = "_clinical.json"
IGO_DESTINATION = "igo"
CLINICAL_DESTINATION = "clinical"


def object_key(entity_id: Column, suffix: str) -> Column:
    """Object name: the entity ID as given (no trimming or escaping) plus the kind suffix."""
    return F.concat(entity_id, F.lit(suffix))


def safe_file_name(key: Column) -> Column:
    """Percent-encode every UTF-8 byte outside A-Z a-z 0-9 '-' '_' '.', and a leading '_' or '.'.

    The result never contains '/' and never starts with '_' or '.', so a name
    can neither leave its folder nor be hidden from file listings; distinct
    keys give distinct names.
    """
    enc = F.url_encode(key)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.regexp_replace(enc, r"\A_", "%5F")
    return F.regexp_replace(enc, r"\A\.", "%2E")
