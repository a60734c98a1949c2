"""Landing files to raw, parsed and latest-state tables.

Landing files are the per-entity JSON objects the gateway writes to a landing
folder.  Every version of a file becomes one raw (bronze) row with its
lineage; request and sample rows are split off by file-name suffix and parsed
for their identifiers; the silver tables keep the latest row per key.

The ingest clock of a file version is its modification time, so a batch
replay and any split into micro-batches give the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.functions.clock import ingest_date, ingest_time
from labcdc.functions.records import STRICT_JSON_OPTIONS, single_value
from labcdc.functions.text import utf8_text
from labcdc.operators.latest import latest_per_key

REQUEST_FILE_SUFFIX = "request.json"
SAMPLE_FILE_SUFFIX = "sample.json"

BRONZE_REQUEST_COLUMNS = ["IGO_REQUEST_ID", "REQUEST_JSON", "INGEST_TIME"]
BRONZE_SAMPLE_COLUMNS = ["IGO_REQUEST_ID", "IGO_PRIMARY_ID", "IGO_SAMPLE_NAME", "CMO_SAMPLE_NAME",
                         "CFDNA2DBARCODE", "CMO_PATIENT_ID", "SAMPLE_JSON", "INGEST_TIME"]
BRONZE_RAW_COLUMNS = ["fullFilePath", "datasource", "inputFileName", "ingestTime", "ingestDate", "value",
                      "file_size", "file_modification_time"]

# Lineage kept on parsed rows so ties on ingest time resolve the same way everywhere.
LINEAGE_COLUMNS = ["FILE_MODIFICATION_TIME", "FILE_PATH"]


def file_name(path: Column) -> Column:
    """Last path segment, as written (spaces and non-ASCII kept, no percent-encoding)."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def under_root(path: Column, root: str) -> Column:
    return path.startswith(root.rstrip("/") + "/")


def distinct_versions(files: DataFrame) -> DataFrame:
    """One row per distinct ``(path, modification_time, content)``; repeated listing rows collapse."""
    return files.dropDuplicates(["path", "modification_time", "content"])


def visible_versions(files: DataFrame, root: str | None = None) -> DataFrame:
    """Distinct versions whose name is not hidden ('_' or '.') and whose content is not empty."""
    df = files
    if root is not None:
        df = df.where(under_root(F.col("path"), root))
    df = df.where(~is_hidden(file_name(F.col("path"))) & (F.length(F.col("content")) > 0))
    return distinct_versions(df)


def wholetext(versions: DataFrame) -> DataFrame:
    """``path, modification_time, value``: the whole content as UTF-8 text, invalid bytes as U+FFFD."""
    return versions.select("path", "modification_time", utf8_text(F.col("content")).alias("value"))


def file_lineage(versions: DataFrame) -> DataFrame:
    return versions.select(
        F.col("path").alias("fullFilePath"),
        file_name(F.col("path")).alias("inputFileName"),
        F.col("length").alias("file_size"),
        F.col("modification_time").alias("file_modification_time"),
    )


def suffix_kind(name: Column) -> Column:
    """'request' / 'sample' by case-sensitive name suffix (no underscore required), else null."""
    return (F.when(name.endswith(REQUEST_FILE_SUFFIX), F.lit("request"))
            .when(name.endswith(SAMPLE_FILE_SUFFIX), F.lit("sample")))


def bronze_raw(versions: DataFrame, datasource: str, extra: tuple = ()) -> DataFrame:
    """Raw rows: lineage, landing path, ingest clock and whole text of each file version.

    ``fileMetadata`` keeps the file metadata struct; ``file_size`` and
    ``file_modification_time`` are its two fields most queries need.  ``extra``
    columns of ``versions`` are carried along.
    """
    path, mtime = F.col("path"), F.col("modification_time")
    name = file_name(path)
    return versions.select(
        path.alias("fullFilePath"),
        F.lit(datasource).alias("datasource"),
        name.alias("inputFileName"),
        ingest_time(mtime).alias("ingestTime"),
        ingest_date(mtime).alias("ingestDate"),
        utf8_text(F.col("content")).alias("value"),
        F.col("length").alias("file_size"),
        mtime.alias("file_modification_time"),
        F.struct(
            path.alias("file_path"),
            name.alias("file_name"),
            F.col("length").alias("file_size"),
            F.lit(0).cast("bigint").alias("file_block_start"),
            F.col("length").alias("file_block_length"),
            mtime.alias("file_modification_time"),
        ).alias("fileMetadata"),
        *extra,
    )


def _json_string_fields(value: Column, ddl_paths: dict[str, list[str]]) -> dict[str, Column]:
    """Top-level or nested JSON string fields of ``value`` parsed as one object.

    A field is null when the text is not one JSON object, or the field is
    absent, null, or not a JSON string.  Parsing is strict (a leading
    byte-order mark or trailing text makes the value unparseable).
    """
    tops = list(dict.fromkeys(path[0] for path in ddl_paths.values()))
    schema = "d struct<" + ", ".join(f"{t}: variant" for t in tops) + ">, _corrupt string"
    parsed = F.from_json(F.concat(F.lit('{"d":'), value, F.lit("}")), schema, STRICT_JSON_OPTIONS)
    ok = parsed.getField("_corrupt").isNull() & single_value(value)
    out = {}
    for alias, path in ddl_paths.items():
        v = parsed.getField("d").getField(path[0])
        if len(path) > 1:
            v = F.try_variant_get(v, "$." + ".".join(path[1:]), "variant")
        out[alias] = F.when(ok & (F.schema_of_variant(v) == "STRING"), F.try_variant_get(v, "$", "string"))
    return out


def bronze_requests(raw: DataFrame, keep_lineage: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Request rows of the raw table: ``IGO_REQUEST_ID, REQUEST_JSON, INGEST_TIME``.

    ``extra`` columns of ``raw`` are carried along.
    """
    ids = _json_string_fields(F.col("value"), {"IGO_REQUEST_ID": ["igoRequestId"]})
    cols = [ids["IGO_REQUEST_ID"].alias("IGO_REQUEST_ID"), F.col("value").alias("REQUEST_JSON"),
            F.col("ingestTime").alias("INGEST_TIME"), *extra]
    if keep_lineage:
        cols += [F.col("file_modification_time").alias("FILE_MODIFICATION_TIME"),
                 F.col("fullFilePath").alias("FILE_PATH")]
    return raw.where(F.col("inputFileName").endswith(REQUEST_FILE_SUFFIX)).select(*cols)


SAMPLE_ID_PATHS = {
    "IGO_REQUEST_ID": ["additionalProperties", "igoRequestId"],
    "IGO_PRIMARY_ID": ["primaryId"],
    "IGO_SAMPLE_NAME": ["sampleName"],
    "CMO_SAMPLE_NAME": ["cmoSampleName"],
    "CFDNA2DBARCODE": ["cfDNA2dBarcode"],
    "CMO_PATIENT_ID": ["cmoPatientId"],
}


def sample_identifiers(value: Column) -> list[Column]:
    ids = _json_string_fields(value, SAMPLE_ID_PATHS)
    return [ids[k].alias(k) for k in SAMPLE_ID_PATHS]


def bronze_samples(raw: DataFrame, keep_lineage: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sample rows of the raw table: six identifiers, ``SAMPLE_JSON`` and ``INGEST_TIME``.

    ``extra`` columns of ``raw`` are carried along.
    """
    cols = [*sample_identifiers(F.col("value")), F.col("value").alias("SAMPLE_JSON"),
            F.col("ingestTime").alias("INGEST_TIME"), *extra]
    if keep_lineage:
        cols += [F.col("file_modification_time").alias("FILE_MODIFICATION_TIME"),
                 F.col("fullFilePath").alias("FILE_PATH")]
    return raw.where(F.col("inputFileName").endswith(SAMPLE_FILE_SUFFIX)).select(*cols)


def silver_requests(bronze: DataFrame) -> DataFrame:
    """Latest request row per ``IGO_REQUEST_ID``.

    Ordered by ingest time, then file modification time, path and content, so
    the result does not depend on how the input was split into batches.
    """
    out = latest_per_key(bronze, ["IGO_REQUEST_ID"],
                         ["INGEST_TIME", "FILE_MODIFICATION_TIME", "FILE_PATH", "REQUEST_JSON"])
    return out.select(*BRONZE_REQUEST_COLUMNS, *LINEAGE_COLUMNS)


def silver_samples(bronze: DataFrame) -> DataFrame:
    """Latest sample row per ``(IGO_REQUEST_ID, IGO_PRIMARY_ID)``; a moved sample keeps its old row."""
    out = latest_per_key(bronze, ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"],
                         ["INGEST_TIME", "FILE_MODIFICATION_TIME", "FILE_PATH", "SAMPLE_JSON"])
    return out.select(*BRONZE_SAMPLE_COLUMNS, *LINEAGE_COLUMNS)


def unseen_versions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """File versions with no ledger entry of equal ``(path, modification_time, length)``.

    One anti-join against the ledger's listing columns (repeated ledger rows
    change nothing), then the distinct versions; the dedupe reuses the
    join's partitioning, so content crosses the network once.  Hidden names
    and empty files are included; content is not compared with the ledger.
    """
    key = ["path", "modification_time", "length"]
    new = files.join(ledger.select(*key), key, "left_anti")
    return (new.dropDuplicates([*key, "content"])
            .select(*key, utf8_text(F.col("content")).alias("value")))


def with_ledger_state(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``known``: the ledger has an entry of equal path, modification time and length."""
    key = ["path", "modification_time", "length"]
    entries = ledger.select(*key).distinct().withColumn("known", F.lit(True))
    return versions.join(entries, key, "left").withColumn("known", F.coalesce("known", F.lit(False)))


def silver_sample_changes(bronze: DataFrame) -> DataFrame:
    """Rows of the latest-sample table that new versions insert or update.

    ``bronze`` holds the parsed rows of all versions with lineage and
    ``known``, true for those that the stored table was built from.  A tie in
    everything keeps the stored row.
    """
    keys = ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"]
    rest = [c for c in BRONZE_SAMPLE_COLUMNS if c not in keys]
    order = F.struct("INGEST_TIME", "FILE_MODIFICATION_TIME", "FILE_PATH", "SAMPLE_JSON", "known")
    latest = bronze.groupBy(*keys).agg(F.max_by(F.struct(*rest, "known"), order).alias("row"),
                                       F.max("known").alias("stored"))
    return (latest.where("NOT row.known")
            .select(F.when(F.col("stored"), "update").otherwise("insert").alias("change"), *keys,
                    *[F.col(f"row.{c}") for c in rest]))


def fastq_manifest(silver: DataFrame) -> DataFrame:
    """One row per read file of each latest sample, with its library, run and lanes.

    Positions start at 1 and count null elements.  A value of another JSON
    type than the record model declares is null.
    """
    parsed = F.from_json(F.concat(F.lit('{"d":'), F.col("SAMPLE_JSON"), F.lit("}")),
                         "d struct<libraries: variant>, _corrupt string", STRICT_JSON_OPTIONS)

    def text(v: str, path: str) -> Column:
        return F.expr(f"CASE WHEN schema_of_variant(try_variant_get({v}, '{path}', 'variant')) = 'STRING'"
                      f" THEN try_variant_get({v}, '{path}', 'string') END")

    def elements(v: str, path: str, position: str, element: str) -> Column:
        return F.posexplode(F.expr(f"try_variant_get({v}, '{path}', 'array<variant>')")).alias(position, element)

    keys = [F.col("IGO_REQUEST_ID").alias("igo_request_id"), F.col("IGO_PRIMARY_ID").alias("primary_id")]
    lanes = ("transform(try_variant_get(run, '$.flowCellLanes', 'array<variant>'), l -> CASE WHEN schema_of_variant(l)"
             " IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN try_variant_get(l, '$', 'bigint') END)")
    samples = (silver.where(single_value(F.col("SAMPLE_JSON"))).select(*keys, parsed.alias("p"))
               .where("p._corrupt IS NULL").select("igo_request_id", "primary_id", F.col("p.d.libraries").alias("libraries")))
    libraries = samples.select("igo_request_id", "primary_id", elements("libraries", "$", "l", "library"))
    runs = libraries.select("igo_request_id", "primary_id", "l", text("library", "$.libraryIgoId").alias("library_igo_id"),
                            elements("library", "$.runs", "r", "run"))
    files = runs.select("igo_request_id", "primary_id", "l", "r", "library_igo_id", text("run", "$.runId").alias("run_id"),
                        text("run", "$.flowCellId").alias("flow_cell_id"), text("run", "$.runDate").alias("run_date"),
                        F.expr(lanes).alias("lanes"), elements("run", "$.fastqs", "f", "file"))
    return files.select("igo_request_id", "primary_id", (F.col("l") + 1).alias("library_pos"),
                        (F.col("r") + 1).alias("run_pos"), (F.col("f") + 1).alias("file_pos"), "library_igo_id", "run_id",
                        "flow_cell_id", "run_date", "lanes", text("file", "$").alias("fastq")).where("fastq IS NOT NULL")
