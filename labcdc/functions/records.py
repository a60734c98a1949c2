"""Strict decoding, validation and normalization of request and sample records.

All expressions are generated from the record model in :mod:`labcdc.schemas`
and evaluate inside the JVM: JSON is parsed once with ``from_json`` into a
shape whose scalars are VARIANT, the JSON kind of every value is checked with
``schema_of_variant``, and the typed, normalized record is built with
``named_struct``/``transform``/``coalesce``.  No Python runs per row.

The expressions are generated as Spark SQL text (cached per schema) and
handed to the JVM in one call, rather than assembled node by node from
Python, which keeps planning time small even for the nested record model.

Rules enforced (they match what the producing service accepts):

* string fields must hold JSON strings, booleans ``true``/``false``, doubles
  numbers, lane lists arrays of integers, lists arrays and structs objects;
  JSON null is allowed anywhere;
* keys are case-sensitive and undeclared keys are ignored;
* UUID fields must be in one of the forms accepted by :mod:`.uuids`.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from labcdc.functions.text import NO_LIMIT
from labcdc.functions.uuids import UUID_PATTERN
from labcdc.schemas import ZERO_UUID, Field, parse_shape

# JSON kinds, as reported by schema_of_variant, accepted for each scalar kind.
_INTEGER_KINDS = "'BIGINT', 'INT', 'SMALLINT', 'TINYINT'"
_KINDS = {
    "string": "'STRING', 'VOID'",
    "uuid": "'STRING', 'VOID'",
    "boolean": "'BOOLEAN', 'VOID'",
    "double": f"'VOID', 'DOUBLE', 'FLOAT', {_INTEGER_KINDS}",
}

# Options that make from_json as strict as a standard JSON decoder.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "maxStringLen": NO_LIMIT,
}

_EMPTY_STRINGS = "CAST(array() AS array<string>)"


def sql_literal(s: str) -> str:
    """``s`` as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field(x: str, name: str) -> str:
    return f"({x}).{name}"


def _var(depth: int) -> str:
    return f"x{depth}"


def _has_uuid(fields: tuple[Field, ...]) -> bool:
    return any(f.kind == "uuid" or (f.of and _has_uuid(f.of)) for f in fields)


def _and(conds: list[str]) -> str:
    return " AND ".join(f"({c})" for c in conds) if conds else "true"


@lru_cache(maxsize=None)
def types_ok_sql(x: str, fields: tuple[Field, ...], depth: int = 0) -> str:
    """SQL: every scalar under parse-shape struct ``x`` has its declared JSON kind.

    Container mismatches (a string where an object or array belongs) are caught
    by the parser itself and reported through the corrupt-record column.
    """
    conds = []
    e = _var(depth)
    for f in fields:
        v = _field(x, f.name)
        if f.kind in _KINDS:
            extra = f" OR schema_of_variant({v}) LIKE 'DECIMAL%'" if f.kind == "double" else ""
            conds.append(f"{v} IS NULL OR schema_of_variant({v}) IN ({_KINDS[f.kind]}){extra}")
        elif f.kind == "longs":
            conds.append(f"{v} IS NULL OR forall({v}, {e} -> {e} IS NULL OR "
                         f"schema_of_variant({e}) IN ('VOID', {_INTEGER_KINDS}))")
        elif f.kind == "strings":
            conds.append(f"{v} IS NULL OR forall({v}, {e} -> {e} IS NULL OR "
                         f"schema_of_variant({e}) IN ('STRING', 'VOID'))")
        elif f.kind in ("struct", "optional_struct"):
            conds.append(f"{v} IS NULL OR ({types_ok_sql(v, f.of, depth)})")
        else:
            conds.append(f"{v} IS NULL OR forall({v}, {e} -> {e} IS NULL OR "
                         f"({types_ok_sql(e, f.of, depth + 1)}))")
    return _and(conds)


def _string_of(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def uuid_valid_sql(s: str) -> str:
    return f"coalesce({s} RLIKE {sql_literal(UUID_PATTERN)}, false)"


def canonical_uuid_sql(s: str) -> str:
    hex32 = (f"regexp_replace(lower(regexp_replace({s}, {sql_literal('(?i)^urn:uuid:')}, '')), "
             f"{sql_literal('[{}-]')}, '')")
    return (f"CASE WHEN {uuid_valid_sql(s)} THEN regexp_replace({hex32}, "
            f"{sql_literal('^(.{8})(.{4})(.{4})(.{4})(.{12})$')}, '$1-$2-$3-$4-$5') END")


@lru_cache(maxsize=None)
def uuids_ok_sql(x: str, fields: tuple[Field, ...], depth: int = 0) -> str:
    """SQL: every UUID field under ``x`` is null or a string in a valid form."""
    conds = []
    e = _var(depth)
    for f in fields:
        v = _field(x, f.name)
        if f.kind == "uuid":
            conds.append(f"{_string_of(v)} IS NULL OR {uuid_valid_sql(_string_of(v))}")
        elif f.kind in ("struct", "optional_struct") and _has_uuid(f.of):
            conds.append(f"{v} IS NULL OR ({uuids_ok_sql(v, f.of, depth)})")
        elif f.kind in ("structs", "optional_structs") and _has_uuid(f.of):
            conds.append(f"{v} IS NULL OR forall({v}, {e} -> {e} IS NULL OR ({uuids_ok_sql(e, f.of, depth + 1)}))")
    return _and(conds)


@lru_cache(maxsize=None)
def uuid_strings_sql(x: str, fields: tuple[Field, ...], depth: int = 0) -> str:
    """SQL: array of every UUID field value under ``x`` that is a JSON string, at any depth."""
    parts = []
    e = _var(depth)
    for f in fields:
        v = _field(x, f.name)
        if f.kind == "uuid":
            parts.append(f"array(CASE WHEN schema_of_variant({v}) = 'STRING' THEN {_string_of(v)} END)")
        elif f.kind in ("struct", "optional_struct") and _has_uuid(f.of):
            parts.append(f"coalesce({uuid_strings_sql(v, f.of, depth)}, {_EMPTY_STRINGS})")
        elif f.kind in ("structs", "optional_structs") and _has_uuid(f.of):
            parts.append(f"coalesce(flatten(transform({v}, {e} -> "
                         f"coalesce({uuid_strings_sql(e, f.of, depth + 1)}, {_EMPTY_STRINGS}))), {_EMPTY_STRINGS})")
    if not parts:
        return _EMPTY_STRINGS
    joined = f"concat({', '.join(parts)})" if len(parts) > 1 else parts[0]
    return f"filter({joined}, s{depth} -> s{depth} IS NOT NULL)"


@lru_cache(maxsize=None)
def normalize_sql(x: str, fields: tuple[Field, ...], depth: int = 0) -> str:
    """SQL: typed record with every declared field in order and zero values for absent ones.

    ``x`` is a parse-shape struct and may be null, which yields the all-zero record.
    """
    out = []
    e = _var(depth)
    for f in fields:
        v = _field(x, f.name)
        k = f.kind
        if k == "string":
            s = f"coalesce({_string_of(v)}, '')"
        elif k == "uuid":
            s = f"CASE WHEN {_string_of(v)} IS NULL THEN '{ZERO_UUID}' ELSE {canonical_uuid_sql(_string_of(v))} END"
        elif k == "boolean":
            s = f"coalesce(try_variant_get({v}, '$', 'boolean'), false)"
        elif k == "double":
            s = f"coalesce(try_variant_get({v}, '$', 'double'), CAST(0 AS DOUBLE))"
        elif k == "longs":
            s = f"transform({v}, {e} -> coalesce(try_variant_get({e}, '$', 'bigint'), CAST(0 AS BIGINT)))"
        elif k == "strings":
            s = f"transform({v}, {e} -> coalesce({_string_of(e)}, ''))"
        elif k == "struct":
            s = normalize_sql(v, f.of, depth)
        elif k == "optional_struct":
            s = f"CASE WHEN {v} IS NOT NULL THEN {normalize_sql(v, f.of, depth)} END"
        elif k == "structs":
            s = f"transform({v}, {e} -> {normalize_sql(e, f.of, depth + 1)})"
        else:
            s = f"transform({v}, {e} -> CASE WHEN {e} IS NOT NULL THEN {normalize_sql(e, f.of, depth + 1)} END)"
        out.append(f"'{f.name}', {s}")
    return f"named_struct({', '.join(out)})"


def types_ok(x: str, fields: tuple[Field, ...]) -> Column:
    return F.expr(types_ok_sql(x, fields))


def uuids_ok(x: str, fields: tuple[Field, ...]) -> Column:
    return F.expr(uuids_ok_sql(x, fields))


def uuid_strings(x: str, fields: tuple[Field, ...]) -> Column:
    return F.expr(uuid_strings_sql(x, fields))


def normalize(x: str, fields: tuple[Field, ...]) -> Column:
    """Normalized typed record of the parse-shape struct named by SQL expression ``x``."""
    return F.expr(normalize_sql(x, fields))


def _shape_ddl(fields: tuple[Field, ...]) -> str:
    return "struct" + parse_shape(fields).simpleString()[len("struct"):]


def parse_object(text: Column, fields: tuple[Field, ...]) -> Column:
    """Parse JSON text expected to hold one object of ``fields``.

    Returns ``struct<d: shape, _corrupt: string>``.  The text is wrapped as the
    value of a field, so a non-object at the top level is reported through
    ``_corrupt`` like any nested container mismatch.
    """
    schema = f"d {_shape_ddl(fields)}, _corrupt string"
    return F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), schema, STRICT_JSON_OPTIONS)


def parse_array(text: Column, fields: tuple[Field, ...]) -> Column:
    """Parse JSON text expected to hold an array of objects of ``fields``.

    Wrapping the text stops the parser from accepting a lone object where the
    array belongs.
    """
    schema = f"d array<{_shape_ddl(fields)}>, _corrupt string"
    return F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), schema, STRICT_JSON_OPTIONS)


def object_ok_sql(parsed: str, fields: tuple[Field, ...]) -> str:
    """SQL: ``parsed`` (from :func:`parse_object`) is one object obeying the type rules."""
    d = f"({parsed}).d"
    return f"coalesce(({parsed})._corrupt IS NULL AND {d} IS NOT NULL AND ({types_ok_sql(d, fields)}), false)"


def array_ok_sql(parsed: str, fields: tuple[Field, ...]) -> str:
    """SQL: ``parsed`` (from :func:`parse_array`) is an array of objects obeying the type rules."""
    d = f"({parsed}).d"
    return (f"coalesce(({parsed})._corrupt IS NULL AND {d} IS NOT NULL AND "
            f"forall({d}, h -> h IS NOT NULL AND ({types_ok_sql('h', fields, 0)})), false)")


def single_value_sql(text: str) -> str:
    """SQL: the JSON text ``text`` holds one value and nothing after it.

    The parse wrappers are objects, which trailing text can close early with a
    brace.  Here the text is the only element of an array, which a brace cannot
    close; text that closes the array fails in the object.
    """
    return f"coalesce(json_array_length(concat('[', {text}, ']')) = 1, false)"


def single_value(text: Column) -> Column:
    """True when JSON text holds one value and nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def to_compact_json(record: Column) -> Column:
    """Compact JSON of a record in declared field order, null values written as null."""
    return F.to_json(record, {"ignoreNullFields": "false"})
