"""Projections, filters, joins, deduplication and aggregation.

Everything here is a plain DataFrame transformation.  Aggregations are written
so that Spark's partial (map-side) aggregation applies, which keeps a hot key
-- one movie holding a large share of all ratings -- from landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename: ``{source: target}`` in output order."""
    items = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in items])


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Project a column list given at run time, in the order given.

    ``None`` keeps every column in table order.  An unknown name fails before
    any row is read.
    """
    if columns is None:
        return df
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; available: {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def available_columns(df: DataFrame) -> list[str]:
    """The column names a caller may ask for, in table order."""
    return list(df.columns)


def stamp_run(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns such as the logical date to every row."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def filter_by_keys(df: DataFrame, column: str, values: Iterable, keep: bool) -> DataFrame:
    """Keep or remove rows whose ``column`` is in ``values``.

    Removal follows SQL ``DELETE`` semantics: a row whose condition is unknown
    (NULL key) is not deleted.
    """
    values = list(values)
    if not values:
        return df if not keep else df.where(F.lit(False))
    match = F.col(column).isin(values)
    return df.where(match) if keep else df.where(~F.coalesce(match, F.lit(False)))


def classify_status(code: Column | str, low: int = 200, high: int = 208) -> Column:
    """Success flag: the status code lies in ``[low, high]``."""
    code = F.col(code) if isinstance(code, str) else code
    return code.between(low, high)


def pick_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], positions: Iterable[int],
                   name: str = "position") -> DataFrame:
    """Rows at the given 0-based positions of each group in ``order``.

    A position listed twice gives one row; positions past a group's end give
    nothing.  The bound on ``row_number`` lets Spark keep only each group's
    first rows in every task before the shuffle (``WindowGroupLimit``), so a
    very large group costs no more than a small one.
    """
    from pyspark.sql import Window

    wanted = sorted({int(p) for p in positions})
    if not wanted:
        return df.where(F.lit(False)).withColumn(name, F.lit(0))
    rn = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    numbered = df.withColumn("_rn", rn).where(F.col("_rn") <= wanted[-1] + 1)
    return (numbered.withColumn(name, (F.col("_rn") - 1).cast("int")).drop("_rn")
            .where(F.col(name).isin(wanted)))


def left_join(dim: DataFrame, facts: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: every ``dim`` row survives, facts without a match do not.

    The join strategy is left to Spark: a side below the broadcast threshold
    (checked against its size, also at run time with adaptive execution) is
    broadcast, anything larger is sort-merge joined.
    """
    return dim.join(facts, on, "left")


def zip_join(left: DataFrame, right: DataFrame, group: str, left_order: str, right_order: str) -> DataFrame:
    """Pair the k-th row of each group on the left with the k-th row on the right.

    Both sides are numbered within their group and joined on ``(group, pos)``;
    a group ends at its shorter side and nothing is padded.  Groups are
    batches of bounded size.
    """
    from pyspark.sql import Window

    def numbered(df: DataFrame, order: str) -> DataFrame:
        return df.withColumn("pos", (F.row_number().over(Window.partitionBy(group).orderBy(order)) - 1).cast("int"))

    return numbered(left, left_order).join(numbered(right, right_order).drop(right_order), [group, "pos"])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], pick: str) -> DataFrame:
    """One row per key: the least non-NULL ``pick`` value survives.

    Written as an aggregate rather than ``row_number() = 1`` so that partial
    aggregation bounds the work per key even when one key repeats very often.
    """
    return df.groupBy(*keys).agg(F.min(pick).alias(pick))


def rating_sums(ratings: DataFrame, key: str = "movieId", value: str = "rating") -> DataFrame:
    """Per key: sum and count of non-NULL values; NULL keys are dropped.

    This is the aggregation pushed below the movie join: it collapses the
    ratings to one row per movie before anything is joined.
    """
    return (ratings.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(F.col(value).cast("double")).alias("_sum"),
                 F.count(value).alias("_n")))


def _mean(sum_col: Column, n_col: Column) -> Column:
    return F.when(n_col > 0, sum_col / n_col)


def rating_summary(films: DataFrame, ratings: DataFrame, run) -> DataFrame:
    """Average and count per stored movie row, duplicates inflating the count.

    Each stored copy of a movie joins its ratings again, so a row stored k times
    counts k times; a retitled copy is its own group.  The ratings are summed
    per movie first and the sums are combined per group, which is exact because
    a sum of sums is the sum over the joined rows.
    """
    sums = rating_sums(ratings)
    joined = left_join(films, sums, films["id"] == sums["movieId"])
    grouped = (joined.groupBy("id", "imdbId", "title")
               .agg(F.sum("_sum").alias("_sum"), F.sum(F.coalesce("_n", F.lit(0))).alias("_n")))
    return grouped.select(
        F.col("id"), F.col("imdbId").alias("imdb_id"), F.col("title").alias("movie_title"),
        _mean(F.col("_sum"), F.col("_n")).alias("avg_rating"),
        F.col("_n").cast("bigint").alias("num_ratings"),
        F.lit(run).cast("timestamp").alias("logical_date"))


def rating_snapshot(films: DataFrame, ratings: DataFrame, run) -> DataFrame:
    """Average and count per movie ``(id, imdbId)`` after deduplication.

    Films are reduced to one row per ``(id, imdbId)`` and ratings to one row per
    movie id before the join, so the join sees at most one row per key on each
    side.  An unrated movie keeps a NULL average and a count of 0.
    """
    movies = dedupe_by_key(films, ["id", "imdbId"], "title")
    sums = rating_sums(ratings)
    joined = left_join(movies, sums, movies["id"] == sums["movieId"])
    return joined.select(
        F.col("id"), F.col("imdbId").alias("imdb_id"), F.col("title").alias("movie_title"),
        _mean(F.col("_sum"), F.col("_n")).alias("avg_rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        F.lit(run).cast("timestamp").alias("logical_date"))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``GROUP BY`` every selected column with no aggregate; NULL equals NULL."""
    return (df.select(*columns) if columns else df).distinct()


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows, NULLs included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def reconcile_counts(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Source and sink row counts and their difference, as one row."""
    # One pass over each side: tag rows by side, then a single global sum.
    tagged = (source.select(F.lit(1).alias("_src"), F.lit(0).alias("_dst"))
              .unionByName(sink.select(F.lit(0).alias("_src"), F.lit(1).alias("_dst"))))
    counts = tagged.agg(F.coalesce(F.sum("_src"), F.lit(0)).cast("bigint").alias("source_rows"),
                        F.coalesce(F.sum("_dst"), F.lit(0)).cast("bigint").alias("sink_rows"))
    return counts.withColumn("difference", (F.col("source_rows") - F.col("sink_rows")).cast("bigint"))


def map_sum(df: DataFrame, value: Column, name: str = "total") -> DataFrame:
    """Sum of an expression over all rows, 0 for no rows or only NULLs."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name))


def count_per_group(df: DataFrame, groups: Sequence[str], key: str, name: str = "fires") -> DataFrame:
    """Rows per ``(groups..., key)``, NULL keys left out."""
    return df.where(F.col(key).isNotNull()).groupBy(*groups, key).agg(F.count(F.lit(1)).alias(name))


def totals_with_grand_total(counts: DataFrame, key: str, value: str, name: str = "fires") -> DataFrame:
    """Per-key sums plus one total row with ``key`` NULL and ``is_total`` true.

    The total is a global aggregate, so it exists -- as 0 -- even for no input,
    which a ``rollup`` would not give.
    """
    per_key = (counts.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))
               .select(F.col(key), F.lit(False).alias("is_total"), F.col(name)))
    key_type = counts.schema[key].dataType.simpleString()
    total = (per_key.agg(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name))
             .select(F.lit(None).cast(key_type).alias(key), F.lit(True).alias("is_total"), F.col(name)))
    return per_key.unionByName(total)


def gather_ordered(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column | str,
                   name: str) -> DataFrame:
    """Collect one value per row into a list per group, in ``order``, NULLs last.

    Meant for bounded groups (a page, a batch, one run's objects); the list is
    built from sorted structs so that the order does not depend on shuffles.
    """
    value = F.col(value) if isinstance(value, str) else value
    # Each order column is preceded by its NULL flag, so NULLs sort last.
    keys = []
    for i, c in enumerate(order):
        keys += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    packed = F.struct(*keys, value.alias("_v"))
    return (df.groupBy(*groups)
            .agg(F.array_sort(F.collect_list(packed)).alias("_items"))
            .select(*groups, F.transform("_items", lambda s: s["_v"]).alias(name)))


def latest_per_group(df: DataFrame, group: str, order: str) -> DataFrame:
    """Rows whose ``order`` equals the greatest value of their group.

    The maxima are a partial aggregate with one row per group; the rows are then
    kept by a semi join on ``(group, order)``, which spreads a large group over
    its many ``order`` values instead of one window partition.
    """
    newest = df.groupBy(group).agg(F.max(order).alias(order))
    return df.join(newest, [group, order], "left_semi").select(*df.columns)


def union_parts(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_parts needs at least one frame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
