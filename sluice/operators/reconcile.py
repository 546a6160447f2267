"""Name the rows in which two copies of a table differ, reading rows only where fingerprints do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import fresh_folder

# Groups of rows that are compared by fingerprint first.
BUCKETS = 1 << 16


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    """A hash of whole rows; Spark's own skips NULLs, so it would not tell in which column one stands."""
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns)


def _fingerprints(side: DataFrame, columns: Sequence[str], sign: int) -> DataFrame:
    wide = [F.col(f"h{seed}").cast("decimal(38,0)") * sign for seed in (1, 2)]
    return (side.select("bucket", *[_row_hash(columns, seed).alias(f"h{seed}") for seed in (1, 2)])
            .groupBy("bucket").agg(F.sum(F.lit(sign)).alias("n"), *[F.sum(w).alias(f"h{i}") for i, w in enumerate(wide)]))


def differing_buckets(source: DataFrame, sink: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Buckets whose rows differ: their number of rows, or one of two sums of row hashes."""
    both = _fingerprints(source, columns, 1).unionByName(_fingerprints(sink, columns, -1))
    return (both.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "h0", "h1")])
            .where("n <> 0 or h0 <> 0 or h1 <> 0").select("bucket"))


def reconcile_rows(source: DataFrame, sink: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Every distinct row that two tables hold in different numbers.

    Both have the same columns.  Returns these, ``source_rows`` and ``sink_rows``
    (copies on each side) and ``finding``: ``changed`` where the ``key`` has more copies of one row in the
    source and of another in the sink, else ``missing`` or ``extra``, as seen
    from the sink.  NULL equals NULL, and text is compared byte for byte.

    Rows are dealt to buckets by their key, and each bucket's sums of row
    hashes are compared first.  Equal tables thus cost one scan of each and no shuffle
    of rows; otherwise only the rows of differing buckets are counted.
    """
    columns = source.columns
    deal = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    source, sink = source.withColumn("bucket", deal), sink.select(*columns).withColumn("bucket", deal)
    # At most ``buckets`` numbers.
    found = F.broadcast(differing_buckets(source, sink, columns))
    tagged = (source.withColumn("source_rows", F.lit(1)).withColumn("sink_rows", F.lit(0))
              .unionByName(sink.withColumn("source_rows", F.lit(0)).withColumn("sink_rows", F.lit(1))))
    counts = (tagged.join(found, "bucket", "left_semi").groupBy(*columns)
              .agg(*[F.sum(c).cast("long").alias(c) for c in ("source_rows", "sink_rows")]).where("source_rows <> sink_rows"))
    folder = fresh_folder(source.sparkSession, "differences")
    counts.write.parquet(folder)
    counts = source.sparkSession.read.parquet(folder)
    lost = F.col("source_rows") > F.col("sink_rows")
    changed = (counts.groupBy(F.col(key).alias("_key")).agg(F.max(lost).alias("lost"), F.max(~lost).alias("gained"))
               .where("lost and gained").select("_key", F.lit(True).alias("_changed")))
    finding = F.when(F.col("_changed"), "changed").when(lost, "missing").otherwise("extra")
    return (counts.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left")
            .select(*columns, "source_rows", "sink_rows", finding.alias("finding")))
