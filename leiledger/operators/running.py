"""What came before each row of its series, without one task per series.

A series (the versions of one company, all mentions of one parent) can hold a
large share of all rows.  So each one is cut into parts of at most so many
arrivals, in arrival order.  Parts are looked at alone, and each passes one
summary row on; a window over these few summaries tells every part what the
earlier ones left.  All of it is one plan of windows, aggregates and an equi-join
whose partitions are parts.

Most series are short, and cutting these costs more than it saves.  A caller that can
count its rows cheaply names the long ones (``long_series``); only they are cut then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 10_000
#: Groups of series that are counted together when long ones are looked for.
SERIES_GROUPS = 1 << 16


def _part(arrival: str, part_rows: int) -> Column:
    """The stretch of its file or stream that an arrival lies in; parts sort as arrivals do."""
    a = F.col(arrival)
    return F.struct(a["published_at"].alias("published_at"), a["feed_rank"].alias("feed_rank"),
                    a["kind_rank"].alias("kind_rank"), a["file_id"].alias("file_id"),
                    F.expr(f"{arrival}.position div {part_rows}").alias("stretch"))


def long_series(rows: DataFrame, series: str, part_rows: int = PART_ROWS) -> DataFrame:
    """The series with more than ``part_rows`` rows: at most one for every so many rows of the table.

    Series are first counted in groups, by a short number instead of their long keys; only in groups
    that are large enough to hold a long one is each counted by itself.
    """
    rows = rows.select(series, F.pmod(F.xxhash64(series), F.lit(SERIES_GROUPS)).cast("int").alias("_group"))
    large = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > part_rows).select("_group")
    return rows.join(F.broadcast(large), "_group", "left_semi").groupBy(series).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > part_rows).select(series)


def _whole(rows: DataFrame, series: str, latest: dict[str, Column], opening: Column | None,
           least: dict[str, Column], arrival: str, closing: Column | None) -> DataFrame:
    """What :func:`running` adds, for series short enough to be looked at whole."""
    within = Window.partitionBy(series).orderBy(arrival)
    throughout = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("n", F.row_number().over(within).cast("long"))

    def marked(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct("n", value.alias("value")))

    return placed.select(
        *rows.columns, "n", F.lead(F.lit(1)).over(within).isNull().alias("is_last"),
        *([F.first(opening).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("opening")]
          if opening is not None else []),
        *([F.last(closing, ignorenulls=True).over(throughout).alias("closing")] if closing is not None else []),
        *[F.last(marked(value), ignorenulls=True).over(before).alias(name) for name, value in latest.items()],
        *[F.min(value).over(before).alias(name) for name, value in least.items()])


def running(rows: DataFrame, series: str, latest: dict[str, Column], opening: Column | None = None,
            least: dict[str, Column] | None = None, arrival: str = "arrival", part_rows: int = PART_ROWS,
            long: DataFrame | None = None, closing: Column | None = None) -> DataFrame:
    """Add each row's place in its series and the latest earlier value of some columns.

    Rows are ordered by ``arrival`` within ``series`` (not null).  Adds ``n`` (from 1),
    ``is_last`` and, for each entry of ``latest``, a struct of that name with ``value``, the
    last non-null value in the rows before, and ``n``, its place; null if there is none.
    ``opening`` adds ``opening``, its value in the first row of the series, and ``least`` the
    smallest value of each of its entries in the rows before.  ``closing`` adds ``closing``, its
    last non-null value in the whole series.  With ``long`` (see :func:`long_series`), all other
    series are looked at whole.
    """
    least = least or {}
    if long is not None:
        long = F.broadcast(long)
        short = rows.where(F.col(series).isNotNull()).join(long, series, "left_anti").select(*rows.columns)
        cut = rows.join(long, series, "left_semi").select(*rows.columns)
        return _whole(short, series, latest, opening, least, arrival, closing).unionByName(
            running(cut, series, latest, opening, least, arrival, part_rows, closing=closing))
    within = Window.partitionBy(series, "_part").orderBy(arrival)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_part", _part(arrival, part_rows)).withColumn("_i", F.row_number().over(within).cast("long"))
    for name, value in latest.items():
        placed = placed.withColumn(f"_{name}", F.when(value.isNotNull(), F.struct(F.col("_i").alias("n"), value.alias("value"))))
    for name, value in least.items():
        placed = placed.withColumn(f"_{name}", value)
    summary = [F.count(F.lit(1)).alias("_size"), *[F.max(f"_{name}").alias(f"_{name}") for name in latest]]
    summary += [F.min(f"_{name}").alias(f"_{name}") for name in least]
    if opening is not None:
        summary.append(F.min(F.struct("_i", opening.alias("value")))["value"].alias("opening"))
    if closing is not None:
        summary.append(F.max(F.when(closing.isNotNull(), F.struct("_i", closing.alias("value"))))["value"].alias("closing"))
    parts = placed.groupBy(series, "_part").agg(*summary)

    across = Window.partitionBy(series).orderBy("_part")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))

    def moved(mark: str) -> Column:
        return F.when(F.col(mark).isNotNull(), F.struct((F.col("_offset") + F.col(mark)["n"]).alias("n"),
                                                        F.col(mark)["value"].alias("value")))

    first = [F.first("opening").over(across.rowsBetween(Window.unboundedPreceding, 0)).alias("opening")] \
        if opening is not None else []
    last = [F.last("closing", ignorenulls=True).over(across.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)).alias("closing")] if closing is not None else []
    parts = parts.select(series, "_part", "_size", "_offset", F.lead("_size").over(across).isNull().alias("_final"), *first, *last,
                         *[F.last(moved(f"_{name}"), ignorenulls=True).over(earlier).alias(f"_{name}_carried")
                           for name in latest],
                         *[F.min(f"_{name}").over(earlier).alias(f"_{name}_carried") for name in least])
    inside = placed.select(*rows.columns, "_part", "_i", *[
        F.last(f"_{name}", ignorenulls=True).over(before).alias(f"_{name}") for name in latest],
        *[F.min(f"_{name}").over(before).alias(f"_{name}") for name in least])
    return inside.join(parts, [series, "_part"]).select(
        *rows.columns, (F.col("_offset") + F.col("_i")).alias("n"),
        (F.col("_final") & (F.col("_i") == F.col("_size"))).alias("is_last"),
        *(["opening"] if opening is not None else []), *(["closing"] if closing is not None else []),
        *[F.coalesce(moved(f"_{name}"), F.col(f"_{name}_carried")).alias(name) for name in latest],
        *[F.least(f"_{name}", f"_{name}_carried").alias(name) for name in least])
