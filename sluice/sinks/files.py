"""CSV and JSON objects: replace a fixed object, one object per page, staged parts.

CSV is written with a header and no index column, quotes escaped by doubling,
white space untouched, NULL as an empty field and empty text as ``""`` so the
two stay apart when read back with :func:`sluice.sources.files.read_csv`.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sinks import fs

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_replace(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace the object at ``path`` wholly with ``df`` as CSV.

    ``single_file`` gathers the rows into one file, as a published object is
    one file; it is meant for bounded outputs such as one run's result.  Only
    the writing happens in one task, not what comes before it.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_write_batches(df: DataFrame, folder: str, batch: str) -> None:
    """Write one CSV object per batch under ``folder``, replacing the folder.

    Rows are shuffled by batch so that each batch lands in exactly one file;
    a batch is bounded by its page size, so no task holds more than a page.
    """
    (df.repartition(batch).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
       .partitionBy(batch).csv(folder))


def csv_write_objects(df: DataFrame, folder: str, key: str) -> None:
    """Write the rows of each object as one CSV file at ``{folder}/{key}``, replacing the folder.

    The column ``key`` names a row's object and is not stored in it.  Objects
    appear at their keys only after all of them are written, so a failed task
    leaves none.  Moving one takes a single file-system call and no data; an object is
    bounded by its page size, as in :func:`csv_write_batches`.
    """
    spark = df.sparkSession
    csv_write_batches(df, folder, key)
    for name in fs.list_names(spark, folder):
        if not name.startswith(f"{key}="):
            continue
        part, = (n for n in fs.list_names(spark, f"{folder}/{name}") if n.startswith("part-"))
        # Spark writes "/" and other special characters of a value as "%2F" and so on.
        fs.move(spark, f"{folder}/{name}/{part}", f"{folder}/{unquote(name.removeprefix(f'{key}='))}")
        fs.remove_own(spark, f"{folder}/{name}")


def csv_consolidate(parts: DataFrame, path: str) -> None:
    """Merge a run's staged parts into the one CSV object at ``path``, replacing it.

    One file is the requested result, so the rows are gathered into one task;
    a run's result is bounded by the run's requests.
    """
    csv_replace(parts, path, single_file=True)


def json_stage(df: DataFrame, folder: str, batch: str, row_index: str) -> None:
    """Stage one JSON part per batch in column orientation.

    Each part is one object ``{column: {row_index: value}}``.  The batch's rows
    are gathered into maps per column, which is bounded by the batch size.
    """
    value_columns = [c for c in df.columns if c not in (batch, row_index)]
    key = F.col(row_index).cast("string")
    maps = [F.map_from_entries(F.collect_list(F.struct(key, F.col(c)))).alias(c) for c in value_columns]
    parts = df.groupBy(batch).agg(*maps)
    (parts.repartition(batch).write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", "false")
     .partitionBy(batch).json(folder))
