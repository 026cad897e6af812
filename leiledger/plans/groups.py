"""Corporate groups: who reported which parent when, where the chain of parents ends, and who controls whom.

All jobs read the distinct valid consolidation relationships in arrival order.  A
relationship is reported until a version of it is deleted or RETIRED.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leiledger.plans.change_views import BASE_SQL, RR_FIELDS, first_versions
from leiledger.plans.sql_parts import ORDER

LEVELS = {"IS_DIRECTLY_CONSOLIDATED_BY": "direct", "IS_ULTIMATELY_CONSOLIDATED_BY": "ultimate"}
SERIES = ["lei", "level", "parent_lei"]


def _level() -> Column:
    kind, out = F.col("Relationship.RelationshipType"), F.lit(None).cast("string")
    for name, level in LEVELS.items():
        out = F.when(kind == name, level).otherwise(out)
    return out


def consolidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lei, level, parent_lei, arrival, reports) of every consolidation relationship version."""
    ends = F.col("deleted_at").isNotNull() | F.col("Registration.RegistrationStatus").eqNullSafe("RETIRED")
    return first_versions(spark, data_dir, "rr", RR_FIELDS).select(
        F.col("Relationship.StartNode.NodeID").alias("lei"), _level().alias("level"),
        F.col("Relationship.EndNode.NodeID").alias("parent_lei"), "arrival", (~ends).alias("reports")) \
        .where(F.col("level").isNotNull())


def reporting_periods(versions: DataFrame) -> DataFrame:
    """Longest runs of reporting versions per company, level and parent, with the times that bound them.

    A run and the version that ends it share the number of endings before them.  The
    window and both later steps keep the partitioning by company, level and parent.
    """
    before = Window.partitionBy(*SERIES).orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    runs = versions.withColumn("ended", F.count_if(~F.col("reports")).over(before)).groupBy(*SERIES, "ended").agg(
        F.min(F.when(F.col("reports"), F.col("arrival.published_at"))).alias("from_time"),
        F.max(F.when(~F.col("reports"), F.col("arrival.published_at"))).alias("to_time"),
        F.count_if("reports").alias("versions")).where("versions > 0")
    return runs.withColumn("period", F.row_number().over(Window.partitionBy(*SERIES).orderBy("ended"))) \
        .select(*SERIES, "period", "from_time", "to_time", "versions")


def parent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods during which each company reported each parent, per consolidation level."""
    return reporting_periods(consolidations(spark, data_dir))


_CONSOLIDATIONS_SQL = f"""{BASE_SQL},
c AS (SELECT lei, CASE rel_type WHEN 'IS_DIRECTLY_CONSOLIDATED_BY' THEN 'direct' ELSE 'ultimate' END AS level,
             parent AS parent_lei, published_at,
             row_number() OVER (ORDER BY {ORDER}) AS n,
             deleted_at IS NULL AND status IS DISTINCT FROM 'RETIRED' AS reports
      FROM firsts WHERE feed = 'rr'
        AND rel_type IN ('IS_DIRECTLY_CONSOLIDATED_BY', 'IS_ULTIMATELY_CONSOLIDATED_BY'))"""

PARENT_HISTORY_SQL = f"""{_CONSOLIDATIONS_SQL},
s AS (SELECT *, lag(reports) OVER w AS was_reported,
             min(CASE WHEN NOT reports THEN n END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_end
      FROM c WINDOW w AS (PARTITION BY lei, level, parent_lei ORDER BY n)),
r AS (SELECT lei, level, parent_lei, next_end, min(published_at) AS from_time, count(*) AS versions, min(n) AS first_n
      FROM s WHERE reports GROUP BY ALL)
SELECT r.lei, r.level, r.parent_lei,
       row_number() OVER (PARTITION BY r.lei, r.level, r.parent_lei ORDER BY r.first_n) AS period,
       r.from_time, e.published_at AS to_time, r.versions
FROM r LEFT JOIN c e ON e.n = r.next_end
"""


def live_relationships(versions: DataFrame) -> DataFrame:
    """The company, level and parent of each relationship whose last version still reports it."""
    return versions.groupBy(*SERIES).agg(F.max(F.struct("arrival", "reports")).alias("last")).where("last.reports")


def current_parents(versions: DataFrame) -> DataFrame:
    """(lei, direct_lei, reported_lei): the parent of each level whose live relationship arrived last."""
    heads = live_relationships(versions)
    latest = lambda level: F.max(F.when(F.col("level") == level, F.struct("last.arrival", "parent_lei")))["parent_lei"]
    return heads.groupBy("lei").agg(latest("direct").alias("direct_lei"), latest("ultimate").alias("reported_lei"))


def tops(parents: DataFrame) -> DataFrame:
    """(lei, top_lei, levels) for every row of ``parents`` (lei, parent_lei; one row per lei).

    Each pass doubles the steps taken: a path that has not ended jumps on along the path
    of the company it has reached.  If some company is more than n steps below its top,
    another is exactly n steps below the same one.  So a pass that ends no path has only
    companies left that run into a circle; they get nulls.  The number of passes grows
    with the logarithm of the longest chain.
    """
    below = parents.select(F.col("lei").alias("parent_lei"), F.lit(True).alias("open"))
    paths = parents.join(below, "parent_lei", "left").select(
        "lei", F.col("parent_lei").alias("top_lei"), F.lit(1).cast("long").alias("levels"),
        F.coalesce("open", F.lit(False)).alias("open")).checkpoint()
    left = paths.where("open").count()
    while left:
        onward = paths.select(F.col("lei").alias("top_lei"), F.col("top_lei").alias("next_lei"),
                              F.col("levels").alias("more"), F.col("open").alias("still_open"))
        moved = paths.where("open").join(onward, "top_lei").select(
            "lei", F.col("next_lei").alias("top_lei"), (F.col("levels") + F.col("more")).alias("levels"),
            F.col("still_open").alias("open"))
        paths = paths.where("NOT open").unionByName(moved).checkpoint()
        before, left = left, paths.where("open").count()
        if left == before:
            break
    ended = ~F.col("open")
    return paths.select("lei", F.when(ended, F.col("top_lei")).alias("top_lei"),
                        F.when(ended, F.col("levels")).cast("int").alias("levels"))


def ultimate_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top of each company's chain of direct parents beside the ultimate parent that it reports."""
    parents = current_parents(consolidations(spark, data_dir)).checkpoint()
    direct = parents.where(F.col("direct_lei").isNotNull())
    found = parents.join(tops(direct.select("lei", F.col("direct_lei").alias("parent_lei"))), "lei", "left")
    has_direct = F.col("direct_lei").isNotNull()
    verdict = (F.when(has_direct & F.col("top_lei").isNull(), "cycle").when(~has_direct, "no_direct")
               .when(F.col("reported_lei").isNull(), "not_reported")
               .when(F.col("top_lei") == F.col("reported_lei"), "agrees").otherwise("differs"))
    return found.select("lei", "top_lei", F.when(has_direct, F.col("levels")).otherwise(0).alias("levels"),
                        "reported_lei", verdict.alias("verdict"))


ULTIMATE_PARENT_CHECK_SQL = f"""{_CONSOLIDATIONS_SQL.replace("WITH", "WITH RECURSIVE", 1)},
heads AS (SELECT lei, level, parent_lei, max(n) AS n, arg_max(reports, n) AS live FROM c GROUP BY ALL),
p AS (SELECT lei, arg_max(parent_lei, n) FILTER (WHERE level = 'direct') AS direct_lei,
             arg_max(parent_lei, n) FILTER (WHERE level = 'ultimate') AS reported_lei
      FROM heads WHERE live GROUP BY lei),
walk AS (
  SELECT lei, direct_lei AS at_lei, [lei] AS seen FROM p WHERE direct_lei IS NOT NULL
  UNION ALL
  SELECT w.lei, p.direct_lei, list_append(w.seen, w.at_lei)
  FROM walk w JOIN p ON p.lei = w.at_lei
  WHERE p.direct_lei IS NOT NULL AND NOT list_contains(w.seen, w.at_lei)),
ends AS (SELECT lei, arg_max(at_lei, len(seen)) AS at_lei, max(len(seen)) AS levels,
                arg_max(list_contains(seen, at_lei), len(seen)) AS circle
         FROM walk GROUP BY lei)
SELECT p.lei, CASE WHEN NOT circle THEN at_lei END AS top_lei,
       CASE WHEN direct_lei IS NULL THEN 0 WHEN NOT circle THEN levels END AS levels, reported_lei,
       CASE WHEN circle THEN 'cycle' WHEN direct_lei IS NULL THEN 'no_direct'
            WHEN reported_lei IS NULL THEN 'not_reported' WHEN at_lei = reported_lei THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM p LEFT JOIN ends USING (lei)
"""


def controlled(links: DataFrame) -> DataFrame:
    """(parent_lei, lei, levels) for every company below every parent in ``links`` (parent_lei, lei).

    ``levels`` counts the steps of the shortest path.  After a pass, all pairs up to n steps
    apart are known.  A pair of n+1 to 2n steps is one of exactly n steps and a known one
    after it, so each pass doubles the reach, extends only the longest pairs, and the passes
    grow with the logarithm of the deepest group.  In a circle no company is its own subsidiary.
    """
    pairs = links.where(F.col("parent_lei") != F.col("lei")).distinct().withColumn("levels", F.lit(1)).checkpoint()
    reach = 1
    while not (far := pairs.where(F.col("levels") == reach)).isEmpty():
        onward = pairs.select(F.col("parent_lei").alias("middle"), F.col("lei").alias("below"), F.col("levels").alias("more"))
        longer = far.withColumnRenamed("lei", "middle").join(onward, "middle").where(F.col("parent_lei") != F.col("below"))
        longer = longer.select("parent_lei", F.col("below").alias("lei"), (F.col("levels") + F.col("more")).alias("levels"))
        pairs = pairs.unionByName(longer).groupBy("parent_lei", "lei").agg(F.min("levels").alias("levels")).checkpoint()
        reach *= 2
    return pairs


def subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company that each parent controls, directly or through others, with its name and jurisdiction."""
    direct = live_relationships(consolidations(spark, data_dir)).where(F.col("level") == "direct")
    latest = first_versions(spark, data_dir, "lei", ["LEI", "Entity.LegalName", "Entity.LegalJurisdiction"]) \
        .groupBy(F.col("LEI").alias("lei")).agg(F.max_by("Entity", "arrival").alias("e"))
    return controlled(direct.select("parent_lei", "lei")).join(latest, "lei", "left").select(
        "parent_lei", "lei", "levels", F.col("e.LegalName").alias("name"), F.col("e.LegalJurisdiction").alias("jurisdiction"))


SUBSIDIARIES_SQL = f"""{_CONSOLIDATIONS_SQL.replace("WITH", "WITH RECURSIVE", 1)},
links AS (SELECT parent_lei, lei FROM c WHERE level = 'direct' GROUP BY ALL HAVING arg_max(reports, n)),
walk AS (
  SELECT parent_lei, lei, 1 AS levels, [parent_lei, lei] AS seen FROM links WHERE parent_lei <> lei
  UNION ALL
  SELECT w.parent_lei, l.lei, w.levels + 1, list_append(w.seen, l.lei)
  FROM walk w JOIN links l ON l.parent_lei = w.lei WHERE NOT list_contains(w.seen, l.lei)),
names AS (SELECT f.lei, arg_max({{'e': r.Entity}}, ({ORDER.replace("file_id", "f.file_id").replace("position", "f.position")})) AS x
          FROM firsts f JOIN lei_records r ON r.file_id = f.file_id AND r.position = f.position
          WHERE f.feed = 'lei' GROUP BY f.lei)
SELECT parent_lei, lei, min(levels)::INTEGER AS levels, any_value(x.e.LegalName) AS name,
       any_value(x.e.LegalJurisdiction) AS jurisdiction
FROM walk LEFT JOIN names USING (lei) GROUP BY parent_lei, lei
"""
