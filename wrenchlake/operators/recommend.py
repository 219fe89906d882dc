"""Repair recommendations for whole tables of requests.

Every function takes the request table and answers all rows in one plan:
matched faults come from :mod:`wrenchlake.operators.matching`, their repairs
are added up where all matches of a request lie together, and per-request top-k
lists are windows over one request's solutions, never over the fault table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchlake.functions.numbers import half_up, mean_of_sum
from wrenchlake.functions.sizing import DIMENSION_ROWS, bounded_broadcast
from wrenchlake.functions.times import epoch_seconds
from wrenchlake.session import checkpointed
from wrenchlake.operators.matching import (
    MATCH_STRICT_FAULTS_SQL, MATCH_SYMPTOM_FAULTS_SQL, SERVICE_BAND_KM, SIMILAR_FAULTS_SQL, Matches, match_requests)

# The fixed answer for a request that cannot be matched (missing model,
# mileage or symptom): a diagnosis check.
FALLBACK = {
    "maintenance_item": "专业诊断检查", "replaced_parts": "诊断设备", "solution_count": 0,
    "avg_cost": 100.0, "comprehensive_score": 60.0, "suggested_items": ["全面检查"],
    "service_cost": 150.0, "service_confidence": 0.3, "part_name": "通用诊断工具",
    "part_item": "故障诊断", "part_cost": 0.0, "success_rate": 0.5, "confidence_score": 0.3,
}
# Service suggestion when no service matches, and the cost estimate when some do.
DEFAULT_SERVICE_ITEMS = ["机油更换", "机滤更换"]
DEFAULT_SERVICE_COST, MATCHED_SERVICE_COST, DEFAULT_SERVICE_CONFIDENCE = 200.0, 300.0, 0.3
# Parts that do not count as a recommendation, and the stock parts offered instead:
# (position, part_name, maintenance_item, estimated_cost, success_rate).
PLACEHOLDER_PARTS = ["", "诊断设备"]
STOCK_PARTS = [(1, "原厂火花塞", "发动机系统维护", 150.0, 0.8), (2, "刹车片", "制动系统检查", 280.0, 0.7)]
# Confidence when nothing matched.
NO_MATCH_CONFIDENCE = 0.3


def validate_requests(requests: DataFrame) -> DataFrame:
    """Flag requests lacking a model, a mileage or a symptom (first failure)."""
    problem = (F.when(F.col("car_model").isNull() | (F.col("car_model") == ""), "missing_model")
               .when(F.col("mileage").isNull() | (F.col("mileage") == 0), "missing_mileage")
               .when(F.col("symptom").isNull() | (F.col("symptom") == ""), "missing_symptom"))
    return requests.select("request_id", problem.isNull().alias("is_valid"), problem.alias("problem"))


VALIDATE_REQUESTS_SQL = """
SELECT request_id, p IS NULL AS is_valid, p AS problem FROM (
  SELECT request_id, CASE WHEN car_model IS NULL OR car_model = '' THEN 'missing_model'
                          WHEN mileage IS NULL OR mileage = 0 THEN 'missing_mileage'
                          WHEN symptom IS NULL OR symptom = '' THEN 'missing_symptom' END AS p
  FROM repair_requests)"""


def _totals(repairs: DataFrame, *keys: str) -> DataFrame:
    """``repairs`` added up per (``keys``, item, parts)."""
    return repairs.groupBy(*keys, "maintenance_item", "replaced_parts").agg(
        F.count(F.lit(1)).alias("solution_count"),
        F.sum("maintenance_cost").alias("_cost_sum"), F.count("maintenance_cost").alias("_cost_n"),
        F.min("maintenance_cost").alias("_cost_min"), F.max("maintenance_cost").alias("_cost_max"),
        F.min("maintenance_time").alias("first_occurrence"),
        F.sum(epoch_seconds(F.col("maintenance_time"))).alias("_time_sum"), F.count("maintenance_time").alias("_time_n"))


def _solutions(matches: Matches, repairs: DataFrame, *, drop_null_keys: bool) -> DataFrame:
    """Per (request, item, parts): the repairs of the matched faults, added up.

    Matches that requests share are added up per group of requests, which receive the
    finished result of their group.
    """
    rows = repairs.select("fault_id", "maintenance_item", "replaced_parts", "maintenance_cost", "maintenance_time")
    if drop_null_keys:
        rows = rows.dropna(subset=["maintenance_item", "replaced_parts"])
    found = _totals(matches.near_repairs(rows), "request_id")
    for one in matches.shared:
        per_group = _totals(one.of_groups(rows).drop("fault_id"), *one.keys)
        found = found.unionByName(one.requests.join(per_group, one.keys).drop(*one.keys))
    return found


def solution_stats(matches: Matches, repairs: DataFrame) -> DataFrame:
    """Repair solutions used on each request's similar faults."""
    return _solutions(matches, repairs, drop_null_keys=True).select(
        "request_id", "maintenance_item", "replaced_parts", "solution_count",
        mean_of_sum(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
        F.col("_cost_min").cast("double").alias("min_cost"),
        F.col("_cost_max").cast("double").alias("max_cost"), "first_occurrence")


def comprehensive_score(count_col, cost_col):
    """40 x frequency (saturating at 10) + 30 x cheapness (free at 0, none at
    2000) + 30; a missing cost earns no cheapness."""
    frequency = F.least(count_col / F.lit(10.0), F.lit(1.0))
    cheapness = F.coalesce(F.greatest(F.lit(0.0), 1 - cost_col / F.lit(2000.0)), F.lit(0.0))
    return 40 * frequency + 30 * cheapness + 30


def rank_solutions(stats: DataFrame, k: int = 5) -> DataFrame:
    """Score each request's solutions and keep the best k."""
    scored = stats.withColumn("comprehensive_score",
                              comprehensive_score(F.col("solution_count"), F.col("avg_cost")))
    order = Window.partitionBy("request_id").orderBy(
        F.desc("comprehensive_score"), "maintenance_item", "replaced_parts")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("request_id", "rank", "maintenance_item", "replaced_parts", "solution_count",
                    "avg_cost", "comprehensive_score"))


STRETCHES = (1, 10, 100, 1000)  # kilometres


def stretches_around(mileage, reach: int):
    """The fewest whole stretches that make up ``mileage`` - ``reach`` to ``mileage`` + ``reach``:
    an array of (width, block), where block n of a width starts at n times it."""
    low, beyond = mileage - F.lit(reach), mileage + F.lit(reach + 1)
    blocks = lambda width, start, end: F.transform(
        F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda n: F.struct(F.lit(width).alias("width"), n.alias("block")))
    parts = []
    for width, wider in zip(STRETCHES, (*STRETCHES[1:], None), strict=True):
        start, end = F.ceil(low / width), F.floor(beyond / width)
        if wider:  # up to and from where the wider ones lie
            times = wider // width
            parts += [blocks(width, start, F.ceil(low / wider) * times), blocks(width, F.floor(beyond / wider) * times, end)]
        else:
            parts.append(blocks(width, start, end))
    return F.concat(*parts)


def mileage_stretches(services: DataFrame, asked: DataFrame) -> DataFrame:
    """Services added up per item within those stretches of mileage that ``asked`` has:
    (car_model, width, block, maintenance_item, n, _first), with their number and first use."""
    place = ["car_model", "width", "block"]
    first = F.min(F.struct(F.col("maintenance_time").isNull().alias("t_null"), "maintenance_time", "maintenance_id"))
    return services.where(F.col("mileage").isNotNull()).select("*", F.explode(F.array(*map(F.lit, STRETCHES))).alias("width")).withColumn(
        "block", F.floor(F.col("mileage") / F.col("width"))).join(asked.select(*place).distinct(), place, "left_semi").groupBy(
            *place, "maintenance_item").agg(F.count("*").alias("n"), first.alias("_first"))


def suggest_services(requests: DataFrame, services: DataFrame, k: int = 3) -> DataFrame:
    """Per request: up to k service items from matching services (ordered by
    each item's first service), cost 300 and confidence min(n/5, 1); or the
    default oil service at 200 and 0.3 when nothing matches.

    Requests meet totals per stretch of mileage, not services, so the work per request
    depends on how many different items there are, not on how many services."""
    asked = bounded_broadcast(requests.where(F.col("car_model").isNotNull() & F.col("mileage").isNotNull()).select(
        "request_id", "car_model", F.explode(stretches_around(F.col("mileage"), SERVICE_BAND_KM - 1)).alias("_s"))
        .select("request_id", "car_model", "_s.*"), 100 * DIMENSION_ROWS)
    used = asked.join(mileage_stretches(services, asked), ["car_model", "width", "block"]).groupBy(
        "request_id", "maintenance_item").agg(F.sum("n").alias("n"), F.min("_first").alias("_first"))
    # The list built below holds k items; services without a named item only count.
    each = Window.partitionBy("request_id")
    place = F.row_number().over(each.orderBy(F.col("maintenance_item").isNull(), "_first"))
    items = used.select("request_id", "maintenance_item", F.sum("n").over(each).alias("service_count"), place.alias("_pos")).where(
        F.col("_pos") <= k).groupBy("request_id").agg(F.first("service_count").alias("service_count"), F.sort_array(F.collect_list(F.when(
            F.col("maintenance_item").isNotNull(), F.struct("_pos", "maintenance_item")))).alias("_items"))
    n = F.coalesce(F.col("service_count"), F.lit(0))
    return (requests.select("request_id").join(items, "request_id", "left")
            .select("request_id", n.cast("bigint").alias("service_count"),
                    F.when(n > 0, F.transform("_items", lambda x: x["maintenance_item"]))
                    .otherwise(F.array(*map(F.lit, DEFAULT_SERVICE_ITEMS))).alias("suggested_items"),
                    F.when(n > 0, F.lit(MATCHED_SERVICE_COST))
                    .otherwise(F.lit(DEFAULT_SERVICE_COST)).alias("estimated_cost"),
                    F.when(n > 0, F.least(n / F.lit(5.0), F.lit(1.0)))
                    .otherwise(F.lit(DEFAULT_SERVICE_CONFIDENCE)).alias("confidence")))


def parts_from_history(ranked: DataFrame, top: int = 3) -> DataFrame:
    """Parts of each request's top solutions; stock parts if none qualify."""
    part = F.struct(F.col("rank").cast("int").alias("position"), F.col("replaced_parts").alias("part_name"),
                    "maintenance_item", F.col("avg_cost").alias("estimated_cost"),
                    F.least(F.col("solution_count") / F.lit(5.0), F.lit(1.0)).alias("success_rate"))
    placeholder = F.coalesce(F.col("replaced_parts").isin(PLACEHOLDER_PARTS), F.lit(False))
    stock = F.array(*[F.struct(F.lit(p).alias("position"), F.lit(n).alias("part_name"),
                               F.lit(i).alias("maintenance_item"), F.lit(c).alias("estimated_cost"),
                               F.lit(s).alias("success_rate")) for p, n, i, c, s in STOCK_PARTS])
    # At most ``top`` parts per request are collected; null ones are left out.
    kept = ranked.where(F.col("rank") <= top).groupBy("request_id").agg(
        F.collect_list(F.when(~placeholder, part)).alias("_parts"))
    return kept.select("request_id", F.explode(
        F.when(F.size("_parts") > 0, F.col("_parts")).otherwise(stock)).alias("p")).select("request_id", "p.*")


def recommendation_confidence(requests: DataFrame, matches: Matches,
                              ranked: DataFrame) -> DataFrame:
    """0.3 without matches, else 0.6 x min(n/10, 1) + 0.4 x min(r/3, 1)."""
    n = matches.fault_counts()
    r = ranked.groupBy("request_id").agg(F.count(F.lit(1)).alias("kept_solutions"))
    nf = F.coalesce(F.col("matched_faults"), F.lit(0)).cast("bigint")
    rf = F.coalesce(F.col("kept_solutions"), F.lit(0)).cast("bigint")
    score = F.when(nf == 0, F.lit(NO_MATCH_CONFIDENCE)).otherwise(
        half_up(0.6 * F.least(nf / F.lit(10.0), F.lit(1.0))
                + 0.4 * F.least(rf / F.lit(3.0), F.lit(1.0)), 2))
    return (requests.select("request_id").join(n, "request_id", "left").join(r, "request_id", "left")
            .select("request_id", nf.alias("matched_faults"), rf.alias("kept_solutions"),
                    score.alias("confidence_score")))


def fallback_recommendations(requests: DataFrame) -> DataFrame:
    """The fixed diagnosis answer for every invalid request."""
    invalid = validate_requests(requests).where(~F.col("is_valid"))
    fb = FALLBACK
    return invalid.select(
        "request_id", F.lit(fb["maintenance_item"]).alias("maintenance_item"),
        F.lit(fb["replaced_parts"]).alias("replaced_parts"),
        F.lit(fb["solution_count"]).cast("bigint").alias("solution_count"),
        F.lit(fb["avg_cost"]).alias("avg_cost"),
        F.lit(fb["comprehensive_score"]).alias("comprehensive_score"),
        F.array(*map(F.lit, fb["suggested_items"])).alias("suggested_items"),
        F.lit(fb["service_cost"]).alias("service_cost"),
        F.lit(fb["service_confidence"]).alias("service_confidence"),
        F.lit(fb["part_name"]).alias("part_name"), F.lit(fb["part_item"]).alias("part_item"),
        F.lit(fb["part_cost"]).alias("part_cost"), F.lit(fb["success_rate"]).alias("success_rate"),
        F.lit(fb["confidence_score"]).alias("confidence_score"))


def repair_recommendations_basic(requests: DataFrame, faults: DataFrame, repairs: DataFrame,
                                 k: int = 5, default_row: bool = False) -> DataFrame:
    """Top-k most frequent solutions from tier-1 faults, else tier-3 faults.

    With ``default_row``, a request without any solution gets one diagnosis
    row (tier null, count 0, cost 100) instead of none.
    """
    matches = match_requests(requests, faults, same_model=False)
    tiers = matches.tiers()
    sols = _solutions(matches, repairs, drop_null_keys=False)
    order = Window.partitionBy("request_id").orderBy(
        F.desc("solution_count"), F.asc_nulls_last("maintenance_item"),
        F.asc_nulls_last("replaced_parts"))
    ranked = sols.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    answered = (ranked.join(tiers, "request_id")
                .select("request_id", F.col("tier").cast("int").alias("tier"),
                        F.col("rank").cast("int").alias("rank"), "maintenance_item", "replaced_parts",
                        "solution_count",
                        mean_of_sum(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
                        F.when(F.col("_time_n") > 0, F.col("_time_sum") / F.col("_time_n"))
                        .alias("avg_time")))
    if not default_row:
        return answered
    unanswered = requests.select("request_id").join(
        answered.select("request_id").distinct(), "request_id", "left_anti")
    return answered.unionByName(unanswered.select(
        "request_id", F.lit(None).cast("int").alias("tier"), F.lit(1).alias("rank"),
        F.lit(FALLBACK["maintenance_item"]).alias("maintenance_item"),
        F.lit(FALLBACK["replaced_parts"]).alias("replaced_parts"),
        F.lit(0).cast("bigint").alias("solution_count"), F.lit(FALLBACK["avg_cost"]).alias("avg_cost"),
        F.lit(None).cast("double").alias("avg_time")))


REPAIR_STRUCT = ("rank", "maintenance_item", "replaced_parts", "solution_count", "avg_cost",
                 "comprehensive_score")
PART_STRUCT = ("position", "part_name", "maintenance_item", "estimated_cost", "success_rate")


def repair_recommendations_full(requests: DataFrame, faults: DataFrame, repairs: DataFrame,
                                services: DataFrame) -> DataFrame:
    """One answer per request: ranked repairs, service suggestion, parts from
    history and a confidence; invalid requests get the fallback answer."""
    checked = validate_requests(requests)
    valid = requests.join(checked.where(F.col("is_valid")).select("request_id"), "request_id",
                          "left_semi")
    # Ranked solutions feed several answers and are computed once.
    matches = match_requests(valid, faults)
    ranked = checkpointed(rank_solutions(solution_stats(matches, repairs)))
    parts = parts_from_history(ranked)
    tiers = matches.tiers()
    repair_lists = ranked.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("rank").cast("int").alias("rank"), *REPAIR_STRUCT[1:])))
        .alias("repairs"))
    part_lists = parts.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(*PART_STRUCT))).alias("parts"))
    service = suggest_services(valid, services)
    confidence = recommendation_confidence(valid, matches, ranked)
    empty_repairs = F.array().cast(
        "array<struct<rank:int,maintenance_item:string,replaced_parts:string,"
        "solution_count:bigint,avg_cost:double,comprehensive_score:double>>")
    empty_parts = F.array().cast(
        "array<struct<position:int,part_name:string,maintenance_item:string,"
        "estimated_cost:double,success_rate:double>>")
    answered = (valid.select("request_id")
                .join(tiers, "request_id", "left")
                .join(repair_lists, "request_id", "left")
                .join(service, "request_id", "left")
                .join(part_lists, "request_id", "left")
                .join(confidence, "request_id", "left")
                .select("request_id", F.col("tier").cast("int").alias("tier"),
                        F.coalesce("repairs", empty_repairs).alias("repairs"),
                        "suggested_items", F.col("estimated_cost").alias("service_cost"),
                        F.col("confidence").alias("service_confidence"),
                        F.coalesce("parts", empty_parts).alias("parts"), "confidence_score"))
    fb = fallback_recommendations(requests)
    fallback = fb.select(
        "request_id", F.lit(None).cast("int").alias("tier"),
        F.array(F.struct(F.lit(1).alias("rank"), "maintenance_item", "replaced_parts",
                         "solution_count", "avg_cost", "comprehensive_score")).alias("repairs"),
        "suggested_items", "service_cost", "service_confidence",
        F.array(F.struct(F.lit(1).alias("position"), "part_name",
                         F.col("part_item").alias("maintenance_item"),
                         F.col("part_cost").alias("estimated_cost"), "success_rate")).alias("parts"),
        "confidence_score")
    return answered.unionByName(fallback)


# Reference SQL (DuckDB) for the recommender queries.
SOLUTION_STATS_SQL = f"""
WITH sim AS ({SIMILAR_FAULTS_SQL}), ids AS (SELECT DISTINCT request_id, fault_id FROM sim)
SELECT i.request_id, r.maintenance_item, r.replaced_parts, count(*) AS solution_count,
       avg(r.maintenance_cost::DOUBLE) AS avg_cost, min(r.maintenance_cost)::DOUBLE AS min_cost,
       max(r.maintenance_cost)::DOUBLE AS max_cost, min(r.maintenance_time) AS first_occurrence
FROM ids i JOIN repair_records r ON r.fault_id = i.fault_id
WHERE r.maintenance_item IS NOT NULL AND r.replaced_parts IS NOT NULL GROUP BY 1, 2, 3"""

RANK_SOLUTIONS_SQL = f"""
WITH s AS ({SOLUTION_STATS_SQL}),
sc AS (SELECT *, 40 * least(solution_count / 10.0, 1.0)
                 + 30 * coalesce(greatest(0.0, 1.0 - avg_cost / 2000.0), 0.0) + 30 AS comprehensive_score FROM s)
SELECT request_id, rank::INTEGER AS rank, maintenance_item, replaced_parts, solution_count, avg_cost,
       comprehensive_score
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY comprehensive_score DESC, maintenance_item, replaced_parts) AS rank
      FROM sc) WHERE rank <= 5"""

SUGGEST_SERVICES_SQL = """
WITH m AS (SELECT q.request_id, s.maintenance_id, s.maintenance_item, s.maintenance_time
           FROM repair_requests q JOIN service_records s
             ON q.car_model = s.car_model AND abs(s.mileage - q.mileage) < 5000),
n AS (SELECT request_id, count(*) AS c FROM m GROUP BY 1),
o AS (SELECT request_id, maintenance_item,
             row_number() OVER (PARTITION BY request_id ORDER BY maintenance_time NULLS LAST, maintenance_id) AS rn
      FROM m WHERE maintenance_item IS NOT NULL),
it AS (SELECT request_id, list(maintenance_item ORDER BY r) AS items
       FROM (SELECT request_id, maintenance_item, min(rn) AS r FROM o GROUP BY 1, 2) GROUP BY 1)
SELECT q.request_id, coalesce(n.c, 0)::BIGINT AS service_count,
  CASE WHEN coalesce(n.c, 0) > 0 THEN coalesce(it.items[1:3], []) ELSE ['机油更换', '机滤更换'] END AS suggested_items,
  CASE WHEN coalesce(n.c, 0) > 0 THEN 300.0 ELSE 200.0 END::DOUBLE AS estimated_cost,
  CASE WHEN coalesce(n.c, 0) > 0 THEN least(n.c / 5.0, 1.0) ELSE 0.3 END::DOUBLE AS confidence
FROM repair_requests q LEFT JOIN n ON n.request_id = q.request_id LEFT JOIN it ON it.request_id = q.request_id"""

RECOMMENDATION_CONFIDENCE_SQL = f"""
WITH sim AS ({SIMILAR_FAULTS_SQL}), rk AS ({RANK_SOLUTIONS_SQL}),
n AS (SELECT request_id, count(DISTINCT fault_id) AS c FROM sim GROUP BY 1),
r AS (SELECT request_id, count(*) AS c FROM rk GROUP BY 1)
SELECT q.request_id, coalesce(n.c, 0)::BIGINT AS matched_faults, coalesce(r.c, 0)::BIGINT AS kept_solutions,
  CASE WHEN coalesce(n.c, 0) = 0 THEN 0.3
       ELSE round(0.6 * least(n.c / 10.0, 1.0) + 0.4 * least(coalesce(r.c, 0) / 3.0, 1.0), 2) END::DOUBLE
       AS confidence_score
FROM repair_requests q LEFT JOIN n ON n.request_id = q.request_id LEFT JOIN r ON r.request_id = q.request_id"""

PARTS_FROM_HISTORY_SQL = f"""
WITH rk AS ({RANK_SOLUTIONS_SQL}), t AS (SELECT * FROM rk WHERE rank <= 3),
k AS (SELECT * FROM t WHERE replaced_parts <> '' AND replaced_parts <> '诊断设备'),
e AS (SELECT DISTINCT request_id FROM t WHERE request_id NOT IN (SELECT request_id FROM k))
SELECT request_id, rank::INTEGER AS position, replaced_parts AS part_name, maintenance_item,
       avg_cost AS estimated_cost, least(solution_count / 5.0, 1.0)::DOUBLE AS success_rate FROM k
UNION ALL SELECT request_id, 1, '原厂火花塞', '发动机系统维护', 150.0, 0.8 FROM e
UNION ALL SELECT request_id, 2, '刹车片', '制动系统检查', 280.0, 0.7 FROM e"""

FALLBACK_RECOMMENDATIONS_SQL = f"""
SELECT request_id, '专业诊断检查' AS maintenance_item, '诊断设备' AS replaced_parts, 0::BIGINT AS solution_count,
       100.0::DOUBLE AS avg_cost, 60.0::DOUBLE AS comprehensive_score, ['全面检查'] AS suggested_items,
       150.0::DOUBLE AS service_cost, 0.3::DOUBLE AS service_confidence, '通用诊断工具' AS part_name,
       '故障诊断' AS part_item, 0.0::DOUBLE AS part_cost, 0.5::DOUBLE AS success_rate,
       0.3::DOUBLE AS confidence_score
FROM ({VALIDATE_REQUESTS_SQL}) WHERE NOT is_valid"""

REPAIR_RECOMMENDATIONS_BASIC_SQL = f"""
WITH t1 AS ({MATCH_STRICT_FAULTS_SQL}), t3 AS ({MATCH_SYMPTOM_FAULTS_SQL}),
m AS (SELECT request_id, 1 AS tier, fault_id FROM t1
      UNION ALL SELECT request_id, 3, fault_id FROM t3 WHERE request_id NOT IN (SELECT request_id FROM t1)),
s AS (SELECT m.request_id, m.tier, r.maintenance_item, r.replaced_parts, count(*) AS solution_count,
             avg(r.maintenance_cost::DOUBLE) AS avg_cost, avg(epoch_us(r.maintenance_time) / 1e6) AS avg_time
      FROM m JOIN repair_records r ON r.fault_id = m.fault_id GROUP BY 1, 2, 3, 4)
SELECT request_id, tier::INTEGER AS tier, rank::INTEGER AS rank, maintenance_item, replaced_parts,
       solution_count, avg_cost, avg_time
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY solution_count DESC,
                                   maintenance_item ASC NULLS LAST, replaced_parts ASC NULLS LAST) AS rank FROM s)
WHERE rank <= 5"""
