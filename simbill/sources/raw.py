"""Raw feeds in a landing folder: scans, inventory and schema checks.

A dataset named ``NAME`` is either the file ``NAME.parquet`` or a folder
``NAME`` (or ``NAME.parquet``) holding Parquet files at any depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.schemas import LOAD_ORDER, RAW_FIELDS, kind_accepts


def dataset_path(landing: str, table: str) -> str:
    return f"{landing.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, landing: str, table: str, schema: T.StructType | None = None, merged: bool = False) -> DataFrame:
    """Scan one raw feed: ``NAME.parquet`` (file or folder), else a folder ``NAME``.

    Schema comes from the Parquet footers, never inferred from rows; nested
    folders are read whole.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", merged)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(dataset_path(landing, table))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return reader.parquet(f"{landing.rstrip('/')}/{table}")


#: Values that stand for a field that a file doesn't have, by Spark type. No feed delivers them.
ABSENT = {
    "string": "~ no such field ~",
    "bigint": -(2**63),
    "int": -(2**31),
    "double": -1.7976931348623157e308,
}


def with_absent_values(schema: T.StructType, fields: Iterable[str]) -> T.StructType:
    """The schema with a default for each field, which Spark reads from files that were written without it."""
    wanted, out = set(fields), []
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if f.name in wanted and kind in ABSENT:
            default = f"CAST('{ABSENT[kind]}' AS {kind})"
            f = T.StructField(f.name, f.dataType, f.nullable, {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default})
        out.append(f)
    return T.StructType(out)


def _is_absent(raw: DataFrame, name: str) -> Column:
    kind = raw.schema[name].dataType.simpleString()
    return F.coalesce(F.col(name) == F.lit(ABSENT[kind]).cast(kind), F.lit(False)) if kind in ABSENT else F.lit(False)


def complete(raw: DataFrame, table: str) -> DataFrame:
    """Rows read with absent values, failing on the first one whose file lacks an expected field."""
    checked = {
        name: F.when(_is_absent(raw, name), F.raise_error(F.concat(F.lit(f"{table}: missing field {name} in "), F.input_file_name()))).otherwise(F.col(name))
        for name in RAW_FIELDS[table]
    }
    return raw.withColumns(checked)


def read_complete(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Scan one raw feed for a load: every file must have every field that the load reads.

    One file's footer gives the schema; what the others lack shows while they are
    read, on the executors and without another pass.
    """
    first = read_raw(spark, landing, table)
    check_fields(first, table)
    return complete(read_raw(spark, landing, table, with_absent_values(first.schema, RAW_FIELDS[table])), table)


def check_fields(raw: DataFrame, table: str, fields: Iterable[str] | None = None) -> None:
    """Fail before any work starts when a field a load reads is missing."""
    present = set(raw.columns)
    for name in fields if fields is not None else RAW_FIELDS[table]:
        if name not in present:
            raise ValueError(f"{table}: missing field {name}")


def landing_inventory(spark: SparkSession, landing: str, expected: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Presence, data-file count and bytes of each expected dataset.

    Lists file metadata only (``path`` and ``length`` of the ``binaryFile``
    source, which never reads file contents when only those are selected).
    Files outside the expected datasets are ignored.
    """
    names = list(expected)
    root = landing.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
    )
    # The dataset is the first path component under the landing folder,
    # with a trailing ".parquet" removed (file or folder form).
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split(":", 1)[-1].lstrip("/")) + "/", "")
    first = F.split(relative, "/").getItem(0)
    dataset = F.regexp_replace(first, r"\.parquet$", "")
    found = listing.select(dataset.alias("name"), F.col("length")).groupBy("name").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("bytes")
    )
    wanted = spark.createDataFrame([(n,) for n in names], "name string")
    return (
        wanted.join(found, "name", "left")
        .select(
            "name",
            (F.coalesce(F.col("n_files"), F.lit(0)) > 0).alias("present"),
            F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files"),
            F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def _odd_files(spark: SparkSession, landing: str, table: str, schema: T.StructType) -> dict[str, tuple[str, str | None]]:
    """Fields that some file lacks ('missing', None) or holds in another type ('wrong_type', that type).

    Only rows with an absent value are asked for, and the statistics in the files'
    footers rule those out, so next to nothing else is read.
    """
    found: dict[str, tuple[str, str | None]] = {}
    while names := [f.name for f in schema.fields if f.name in RAW_FIELDS[table] and f.name not in found]:
        rows = read_raw(spark, landing, table, with_absent_values(T.StructType([schema[x] for x in names]), names))
        absent = F.explode(F.array_compact(F.array(*(F.when(_is_absent(rows, x), F.lit(x)) for x in names))))
        any_absent = F.lit(False)
        for x in names:
            any_absent = any_absent | _is_absent(rows, x)
        try:
            return found | {r.field: ("missing", None) for r in rows.where(any_absent).select(absent.alias("field")).distinct().collect()}
        except (PySparkException, Py4JJavaError) as err:  # Spark names the first column that it can't read as the expected type
            other = re.search(r"while reading file (\S+)\. Data type mismatches when reading Parquet column \[(\w+)\]", str(err))
            if other is None or other[2] not in names:
                raise
            found[other[2]] = ("wrong_type", spark.read.parquet(other[1]).schema[other[2]].dataType.simpleString())
    return found


def validate_raw_schemas(spark: SparkSession, landing: str, tables: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Compare the fields and physical types in all of a feed's files with what the loads read.

    One row per expected field (``ok``, ``missing`` or ``wrong_type``, also if that
    holds for one file only) and one per unexpected field (``extra``).
    """
    rows = []
    for table in tables:
        expected = RAW_FIELDS[table]
        try:
            schema = read_raw(spark, landing, table).schema
        except AnalysisException as err:  # an absent dataset has no fields; every field is missing
            if "PATH_NOT_FOUND" not in str(err):
                raise
            schema = T.StructType([])
        found = {f.name: f.dataType for f in schema.fields}
        odd = _odd_files(spark, landing, table, schema)
        for name, kind in expected.items():
            if name not in found:
                rows.append((table, name, None, "missing"))
            elif not kind_accepts(kind, found[name]):
                rows.append((table, name, found[name].simpleString(), "wrong_type"))
            else:
                status, other = odd.get(name, ("ok", found[name].simpleString()))
                rows.append((table, name, other, status))
        extra = found | {f.name: f.dataType for f in _all_fields(spark, landing, table, schema).fields}
        rows += [(table, name, kind.simpleString(), "extra") for name, kind in extra.items() if name not in expected]
    return spark.createDataFrame(rows, "table_name string, field_name string, found_type string, status string")


def _all_fields(spark: SparkSession, landing: str, table: str, first: T.StructType) -> T.StructType:
    """The fields of all files together; the first file's if their types can't be merged."""
    if not first.fields:
        return first
    try:
        return read_raw(spark, landing, table, merged=True).schema
    except (PySparkException, Py4JJavaError):
        return first
