"""Which activities companies combine, and which of them more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import freeze, read_source
from .reports import EXPLODE_ACTIVITIES_SQL, explode_activities


def activity_pairs(activities: DataFrame) -> DataFrame:
    """Per pair of activity codes that a company lists both of: the number of such companies, and the lift.

    Companies with the same set of codes are counted together first, so the
    pairs of a set are formed once, however many companies have it. A lift of 1
    means that the codes meet no more often than by chance.
    """
    items = explode_activities(activities).where(F.col("code").isNotNull() & F.col("cd_cnpj").isNotNull())
    sets = items.groupBy("cd_cnpj").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    sets = freeze(sets.groupBy("codes").agg(F.count(F.lit(1)).alias("companies")), "activity-sets")
    listed = sets.select(F.explode("codes").alias("code"), "companies").groupBy("code").agg(F.sum("companies").alias("n"))
    everyone = sets.agg(F.sum("companies")).first()[0] or 0

    first = sets.select("companies", "codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = first.select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"), "companies")
    pairs = pairs.groupBy("code_a", "code_b").agg(F.sum("companies").alias("companies"))
    for side in "ab":
        pairs = pairs.join(listed.select(F.col("code").alias(f"code_{side}"), F.col("n").alias(f"n_{side}")), f"code_{side}")
    lift = F.col("companies").cast("double") * everyone / F.col("n_a") / F.col("n_b")
    return pairs.select("code_a", "code_b", "companies", lift.alias("lift"))


def run_activity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_pairs(read_source(spark, source_dir, "company_activities"))


# The same result in plain SQL over the raw table (DuckDB dialect).
ACTIVITY_PAIRS_SQL = f"""WITH items AS (SELECT DISTINCT cd_cnpj, code FROM ({EXPLODE_ACTIVITIES_SQL})
  WHERE code IS NOT NULL AND cd_cnpj IS NOT NULL),
listed AS (SELECT code, count(*) AS n FROM items GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS companies,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT cd_cnpj) FROM items) / any_value(m.n) / any_value(n.n) AS lift
FROM items a JOIN items b ON a.cd_cnpj = b.cd_cnpj AND a.code < b.code
JOIN listed m ON m.code = a.code JOIN listed n ON n.code = b.code GROUP BY a.code, b.code"""
