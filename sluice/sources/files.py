"""File readers: typed and inferred CSV, staged JSON parts, pruned partitions, listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_csv(spark: SparkSession, path: str, schema: str, keep_empty_text: bool = True) -> DataFrame:
    """Quoted CSV with a header, loaded into the declared columns.

    The schema lists every column of the file in file order.  With
    ``keep_empty_text`` an unquoted empty field is NULL while ``""`` stays
    empty text; the text ``NA`` is always a value.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    if keep_empty_text:
        reader = reader.option("nullValue", None)
    return reader.csv(path)


def csv_objects_read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All CSV objects at and below ``folder``, with the path of each row's object as ``object_path``."""
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("nullValue", None).option("recursiveFileLookup", "true")
    return reader.csv(folder).select("*", F.col("_metadata.file_path").alias("object_path"))


def csv_read_columns(spark: SparkSession, path: str, schema: str, columns: Sequence[str]) -> DataFrame:
    """Read named columns only; unknown names fail before any row is read."""
    names = [f.name for f in StructType.fromDDL(schema).fields]
    unknown = [c for c in columns if c not in names]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; available: {names}")
    return read_csv(spark, path, schema).select(*columns)


def csv_read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with column types inferred from the content.

    Inference reads the data an extra time and may type pages differently;
    prefer :func:`read_csv` with a declared schema for production loads.
    """
    return (spark.read.options(**{k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"})
            .option("inferSchema", "true").csv(path))


def json_parts_scan(spark: SparkSession, folder: str, schema: str, batch: str = "batch") -> DataFrame:
    """Rows of all staged column-oriented JSON parts under ``folder``.

    A part is ``{column: {row_index: value}}``; every row index found in any
    column map becomes a row.  A folder with no parts gives an empty result
    with the declared columns.
    """
    fields = StructType.fromDDL(schema).fields
    part_schema = StructType([StructField(f.name, MapType(StringType(), f.dataType)) for f in fields])
    from sluice.sinks import fs

    if not fs.exists(spark, folder):
        return spark.createDataFrame([], StructType(fields))
    parts = (spark.read.schema(part_schema)
             .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
             .json(folder))
    keys = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(f.name), F.array().cast("array<string>"))
                                                for f in fields])))
    rows = parts.select(*[f.name for f in fields], F.explode(keys).alias("_row"))
    return rows.select(*[F.try_element_at(F.col(f.name), F.col("_row")).alias(f.name) for f in fields])


def partition_scan(spark: SparkSession, root: str, schema: str, filters: dict[str, object]) -> DataFrame:
    """Read back one partition of a partitioned CSV folder.

    The filters are on partition columns, so only the matching folders are
    listed and read; a missing partition gives no rows.
    """
    extra = ", ".join(f"{k} {'BIGINT' if isinstance(v, int) else 'STRING'}" for k, v in filters.items())
    from sluice.sinks import fs

    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    df = read_csv(spark, root, f"{schema}, {extra}")
    for k, v in filters.items():
        df = df.where(F.col(k) == F.lit(v))
    return df.drop(*filters.keys())


def file_inventory(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """The files under ``root`` with size and modification time.

    Only metadata is read.  Empty files are left out, as the binary-file
    source does.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "length", "modificationTime").where(F.col("length") > 0)
