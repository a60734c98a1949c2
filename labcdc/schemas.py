"""Record model of the laboratory gateway and the schemas of its tables.

Requests and samples are declared once, as a tree of :class:`Field`.  Every
schema-dependent expression in the library (the parse shape, the strict type
check, UUID validation, normalization and the stored Spark type) is generated
from this tree, so the model lives in exactly one place.

Field kinds mirror how the producing service stores each value:

``string``, ``uuid``, ``boolean``, ``double``
    scalars; absent or null becomes the zero value ('' / zero UUID / false / 0)
``longs``, ``strings``
    lists of scalars; an absent list stays null, null elements become zero values
``struct``
    a struct held by value: absent or null becomes a struct of zero values
``optional_struct``
    a struct held by reference: absent or null stays null
``structs``
    a list of structs held by value: a null element becomes a zero struct
``optional_structs``
    a list of structs held by reference: a null element stays null
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    of: tuple["Field", ...] = ()


def _strings(*names: str) -> tuple[Field, ...]:
    return tuple(Field(n, "string") for n in names)


QC_REPORT = (*_strings("qcReportType", "comments", "investigatorDecision"),)

RUN = (
    *_strings("runMode", "runId", "flowCellId", "readLength", "runDate"),
    Field("flowCellLanes", "longs"),
    Field("fastqs", "strings"),
)

LIBRARY = (
    Field("libraryIgoId", "string"),
    Field("libraryConcentrationNgul", "double"),
    *_strings("captureConcentrationNm", "captureInputNg", "captureName"),
    Field("runs", "optional_structs", RUN),
)

ID_FIELDS = (*_strings("naToExtract", "sampleType", "normalizedPatientId", "recipe"),)

ALIAS = (*_strings("namespace", "value"),)

PROPERTIES = (*_strings("isCmoSample", "igoRequestId"),)

# The 29 sample fields, in the order the producer declares and encodes them.
SAMPLE = (
    Field("smileSampleId", "uuid"),
    Field("smilePatientId", "uuid"),
    *_strings("cmoSampleName", "sampleName", "sampleType", "oncotreeCode",
              "collectionYear", "tubeId", "cfDNA2dBarcode"),
    Field("qcReports", "optional_structs", QC_REPORT),
    Field("libraries", "optional_structs", LIBRARY),
    *_strings("cmoPatientId", "primaryId", "investigatorSampleId", "species", "sex",
              "tumorOrNormal", "preservation", "sampleClass", "sampleOrigin",
              "tissueLocation", "baitSet", "genePanel", "datasource"),
    Field("igoComplete", "boolean"),
    Field("cmoSampleIdFields", "struct", ID_FIELDS),
    Field("patientAliases", "optional_structs", ALIAS),
    Field("sampleAliases", "optional_structs", ALIAS),
    Field("additionalProperties", "optional_struct", PROPERTIES),
)

# The 19 request fields, in declared order; samples are embedded by value.
REQUEST = (
    Field("smileRequestId", "uuid"),
    *_strings("igoRequestId", "genePanel", "projectManagerName", "piEmail", "labHeadName",
              "labHeadEmail", "investigatorName", "investigatorEmail", "dataAnalystName",
              "dataAnalystEmail", "otherContactEmails", "dataAccessEmails", "qcAccessEmails"),
    Field("isCmoRequest", "boolean"),
    Field("bicAnalysis", "boolean"),
    Field("samples", "structs", SAMPLE),
    Field("pooledNormals", "strings"),
    Field("igoProjectId", "string"),
)

# Clinical samples arrive as protobuf; only these two strings are modelled.
CLINICAL_SAMPLE_TYPE = T.StructType([
    T.StructField("primaryId", T.StringType()),
    T.StructField("cmoSampleName", T.StringType()),
])

_SCALAR_TYPES = {
    "string": T.StringType(),
    "uuid": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def stored_type(fields: tuple[Field, ...]) -> T.StructType:
    """Spark type of a normalized record: every declared field, in order."""
    out = []
    for f in fields:
        if f.kind in _SCALAR_TYPES:
            t = _SCALAR_TYPES[f.kind]
        elif f.kind == "longs":
            t = T.ArrayType(T.LongType())
        elif f.kind == "strings":
            t = T.ArrayType(T.StringType())
        elif f.kind in ("struct", "optional_struct"):
            t = stored_type(f.of)
        else:
            t = T.ArrayType(stored_type(f.of))
        out.append(T.StructField(f.name, t))
    return T.StructType(out)


def parse_shape(fields: tuple[Field, ...]) -> T.StructType:
    """Type used to parse raw JSON: containers as declared, every scalar as VARIANT.

    Parsing scalars as VARIANT keeps the JSON kind of each value, so a number
    sent where a string belongs can be told apart from a string, which a typed
    parse would silently convert.
    """
    out = []
    for f in fields:
        if f.kind in _SCALAR_TYPES:
            t = T.VariantType()
        elif f.kind in ("longs", "strings"):
            t = T.ArrayType(T.VariantType())
        elif f.kind in ("struct", "optional_struct"):
            t = parse_shape(f.of)
        else:
            t = T.ArrayType(parse_shape(f.of))
        out.append(T.StructField(f.name, t))
    return T.StructType(out)


REQUEST_TYPE = stored_type(REQUEST)
SAMPLE_TYPE = stored_type(SAMPLE)

ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Envelope of one broker delivery.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Routing configuration: which subject feeds which handler.
ROUTE_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("route", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("payload_format", T.StringType()),
])

# One listed version of a landing file.
LANDING_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Append-only log of keyed object writes; the current objects are its latest row per key.
OBJECT_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("destination", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
])

ROUTES = ("new_request", "update_request", "update_sample", "release_clinical", "update_clinical")
CLINICAL_ROUTES = ("release_clinical", "update_clinical")
JSON_ROUTES = ("new_request", "update_request", "update_sample")

# Quarantine reasons, in the order they are checked; the first that applies is recorded.
REASONS = ("bad_quoting", "bad_json", "bad_protobuf", "bad_uuid", "empty_history", "empty_key")
