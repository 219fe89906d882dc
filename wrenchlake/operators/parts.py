"""Parts recommendations from rule tables, for whole tables of parts requests.

The rules (``part_rules``: kind, pattern, part_name, ord) and prices are small
fixed tables; they are broadcast after a size check and the requests stream
past them.  Per-request lists are windows over at most a handful of candidate
rows per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchlake.functions.numbers import half_up
from wrenchlake.functions.sizing import DIMENSION_ROWS, bounded_broadcast, is_bounded

# Brand price factors: premium brands cost more, mainstream brands list price,
# anything else less; a missing or empty model is priced at list.
PREMIUM_BRANDS = ["宝马", "奔驰", "奥迪", "保时捷", "路虎"]
MAINSTREAM_BRANDS = ["大众", "丰田", "本田"]
PREMIUM_FACTOR, MAINSTREAM_FACTOR, OTHER_FACTOR = 1.5, 1.0, 0.8
# Price of a part missing from the price table.
DEFAULT_PART_PRICE = 100.0
# Confidence and label of each kind of match.
EXACT_CODE = (0.9, "精确匹配")
SAME_SYSTEM = (0.7, "系统匹配")
GENERIC = (0.5, "通用推荐")
ITEM_PHRASE = (0.8, "维修项目匹配")
ITEM_KEYWORD = (0.6, "关键词匹配")
# Code letters that name a system with same-system suggestions.
SYSTEM_LETTERS = ["P", "C", "B"]


def brand_factor(model):
    """Price factor of a car model by the brand names it contains."""
    def any_of(names):
        cond = F.lit(False)
        for name in names:
            cond = cond | model.contains(name)
        return cond
    return (F.when(model.isNull() | (model == ""), F.lit(1.0))
            .when(any_of(PREMIUM_BRANDS), F.lit(PREMIUM_FACTOR))
            .when(any_of(MAINSTREAM_BRANDS), F.lit(MAINSTREAM_FACTOR))
            .otherwise(F.lit(OTHER_FACTOR)))


def _priced(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add estimated_cost for (part_name, car_model) rows.

    Prices are multiplied and rounded as decimals: 1.15 at a factor of 1.5 is
    1.725 and rounds up, which a binary fraction just below it would not.
    """
    price = bounded_broadcast(prices.select("part_name", F.col("base_cost").cast("decimal(12,2)")
                                            .alias("_base")).dropDuplicates(["part_name"]))
    return (rows.join(price, "part_name", "left")
            .withColumn("estimated_cost",
                        F.round(F.coalesce("_base", F.lit(DEFAULT_PART_PRICE).cast("decimal(12,2)"))
                                * brand_factor(F.col("car_model")).cast("decimal(2,1)"), 2).cast("double"))
            .drop("_base"))


def price_parts(parts_requests: DataFrame, rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Price of every rule part for every car model named in the requests.

    The part list is a fixed rule table, broadcast after a size check, so the
    output grows with the number of distinct models only.
    """
    models = parts_requests.select("car_model").distinct()
    parts = bounded_broadcast(rules.select("part_name").distinct())
    return _priced(models.join(parts, how="inner"), prices).select(
        "car_model", "part_name", "estimated_cost")


def _factor_sql(model: str) -> str:
    premium = " OR ".join(f"contains({model}, '{b}')" for b in PREMIUM_BRANDS)
    mainstream = " OR ".join(f"contains({model}, '{b}')" for b in MAINSTREAM_BRANDS)
    return (f"CASE WHEN {model} IS NULL OR {model} = '' THEN 1.0 WHEN {premium} THEN 1.5 "
            f"WHEN {mainstream} THEN 1.0 ELSE 0.8 END")


def _price_sql(model: str, part: str) -> str:
    return (f"round(coalesce((SELECT base_cost::DECIMAL(12,2) FROM part_prices pp WHERE pp.part_name = {part}), 100.00::DECIMAL(12,2))"
            f" * ({_factor_sql(model)})::DECIMAL(2,1), 2)::DOUBLE")


PRICE_PARTS_SQL = f"""
SELECT m.car_model, p.part_name, {_price_sql('m.car_model', 'p.part_name')} AS estimated_cost
FROM (SELECT DISTINCT car_model FROM parts_requests) m
CROSS JOIN (SELECT DISTINCT part_name FROM part_rules) p"""


def _system_lists(rules: DataFrame, top: int = 3) -> DataFrame:
    """Per system letter: the first ``top`` distinct code-rule parts ordered by
    (pattern, ord).  Computed over the rule table only."""
    code_rules = rules.where((F.col("kind") == "code") & F.col("pattern").isNotNull())
    first = (code_rules.withColumn("_letter", F.substring("pattern", 1, 1))
             .where(F.col("_letter").isin(SYSTEM_LETTERS))
             .groupBy("_letter", "part_name")
             .agg(F.min(F.struct("pattern", "ord")).alias("_first")))
    order = Window.partitionBy("_letter").orderBy("_first")
    return (first.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= top)
            .select("_letter", "part_name", "_pos"))


def _candidate(df: DataFrame, source: int, within, conf_label) -> DataFrame:
    conf, label = conf_label
    return df.select("request_id", "car_model", "part_name", F.lit(source).alias("_source"),
                     within.cast("int").alias("_within"), F.lit(conf).alias("confidence"),
                     F.lit(label).alias("match_type"))


def parts_by_code(parts_requests: DataFrame, rules: DataFrame, prices: DataFrame,
                  k: int = 5) -> DataFrame:
    """Exact-code parts (0.9), then same-system parts (0.7), then the first
    two generic parts (0.5), each step skipping parts already listed; top k."""
    req = parts_requests.select("request_id", "fault_code", "car_model")
    # Rows derived from a proven-small rule table are small too: one check.
    few = is_bounded(rules, DIMENSION_ROWS)

    def small(df):
        return F.broadcast(df) if few else df
    small_rules = small(rules)
    coded = req.where(F.col("fault_code").isNotNull() & (F.col("fault_code") != ""))
    exact = coded.join(small_rules.where(F.col("kind") == "code"),
                       F.col("fault_code") == F.col("pattern"))
    exact = _candidate(exact, 1, F.col("ord"), EXACT_CODE)
    systems = small(_system_lists(rules))
    same = coded.join(systems, F.substring("fault_code", 1, 1) == F.col("_letter"))
    same = _candidate(same, 2, F.col("_pos"), SAME_SYSTEM).join(
        exact.select("request_id", "part_name"), ["request_id", "part_name"], "left_anti")
    generic_rules = small_rules.where((F.col("kind") == "generic") & F.col("ord").isin(1, 2))
    generic = req.withColumn("kind", F.lit("generic")).join(generic_rules, "kind")
    listed = exact.select("request_id", "part_name").unionByName(same.select("request_id", "part_name"))
    generic = _candidate(generic, 3, F.col("ord"), GENERIC).join(
        listed, ["request_id", "part_name"], "left_anti")
    return _rank_and_price(exact.unionByName(same).unionByName(generic), prices, k)


def _rank_and_price(candidates: DataFrame, prices: DataFrame, k: int) -> DataFrame:
    """Confidence descending, list order within ties; positions 1..k."""
    order = Window.partitionBy("request_id").orderBy(F.desc("confidence"), "_source", "_within")
    top = candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return _priced(top, prices).select(
        "request_id", F.col("position").cast("int").alias("position"), "part_name", "match_type",
        "confidence", "estimated_cost")


def parts_by_item(parts_requests: DataFrame, rules: DataFrame, prices: DataFrame,
                  k: int = 5) -> DataFrame:
    """Parts of every phrase rule found in the repair item text (0.8, repeats
    kept), then keyword parts not yet listed (0.6); the first k."""
    req = (parts_requests.where(F.col("maintenance_item").isNotNull()
                                & (F.col("maintenance_item") != ""))
           .select("request_id", "maintenance_item", "car_model"))
    text_rules = bounded_broadcast(rules.where(F.col("kind").isin("phrase", "keyword")
                                               & F.col("pattern").isNotNull()))
    hits = req.join(text_rules, F.col("maintenance_item").contains(F.col("pattern")))
    phrase = _candidate(hits.where(F.col("kind") == "phrase"), 1, F.col("ord"), ITEM_PHRASE)
    keyword_hits = hits.where(F.col("kind") == "keyword")
    first_keyword = Window.partitionBy("request_id", "part_name").orderBy("ord")
    keyword = (keyword_hits.withColumn("_first", F.row_number().over(first_keyword))
               .where(F.col("_first") == 1))
    keyword = _candidate(keyword, 2, F.col("ord"), ITEM_KEYWORD).join(
        phrase.select("request_id", "part_name").distinct(), ["request_id", "part_name"], "left_anti")
    return _rank_and_price(phrase.unionByName(keyword), prices, k)


def parts_recommendations(by_code: DataFrame, by_item: DataFrame, k: int = 8) -> DataFrame:
    """Code parts then item parts, first row per part kept, stably sorted by
    confidence; the first k with the total kept and the mean confidence of
    the first three (two decimals)."""
    merged = (by_code.withColumn("_source", F.lit(1))
              .unionByName(by_item.withColumn("_source", F.lit(2))))
    first = Window.partitionBy("request_id", "part_name").orderBy("_source", "position")
    kept = merged.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    order = Window.partitionBy("request_id").orderBy(F.desc("confidence"), "_source", "position")
    whole = Window.partitionBy("request_id")
    ranked = (kept.withColumn("rank", F.row_number().over(order))
              .withColumn("total_recommendations", F.count(F.lit(1)).over(whole))
              .withColumn("_top3", F.avg(F.when(F.col("rank") <= 3, F.col("confidence"))).over(whole)))
    return (ranked.where(F.col("rank") <= k)
            .select("request_id", F.col("rank").cast("int").alias("rank"), "part_name", "match_type",
                    "confidence", "estimated_cost", "total_recommendations",
                    F.coalesce(half_up(F.col("_top3"), 2), F.lit(0.0))
                    .alias("recommendation_confidence")))


# Reference SQL (DuckDB) for the rule-based parts lists.
PARTS_BY_CODE_SQL = f"""
WITH q AS (SELECT * FROM parts_requests WHERE fault_code IS NOT NULL AND fault_code <> ''),
ex AS (SELECT q.request_id, q.car_model, r.part_name, 1 AS src, r.ord AS w, 0.9 AS confidence,
              '精确匹配' AS match_type
       FROM q JOIN part_rules r ON r.kind = 'code' AND r.pattern = q.fault_code),
cr AS (SELECT substr(pattern, 1, 1) AS letter, part_name, pattern, ord,
              row_number() OVER (PARTITION BY substr(pattern, 1, 1), part_name ORDER BY pattern, ord) AS k
       FROM part_rules WHERE kind = 'code' AND pattern IS NOT NULL AND substr(pattern, 1, 1) IN ('P', 'C', 'B')),
sl AS (SELECT letter, part_name, row_number() OVER (PARTITION BY letter ORDER BY pattern, ord) AS pos
       FROM cr WHERE k = 1),
sy AS (SELECT q.request_id, q.car_model, sl.part_name, 2 AS src, sl.pos AS w, 0.7 AS confidence,
              '系统匹配' AS match_type
       FROM q JOIN sl ON sl.letter = substr(q.fault_code, 1, 1) AND sl.pos <= 3
       WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.request_id = q.request_id AND ex.part_name = sl.part_name)),
ge AS (SELECT q.request_id, q.car_model, r.part_name, 3 AS src, r.ord AS w, 0.5 AS confidence,
              '通用推荐' AS match_type
       FROM parts_requests q JOIN part_rules r ON r.kind = 'generic' AND r.ord IN (1, 2)
       WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.request_id = q.request_id AND ex.part_name = r.part_name)
         AND NOT EXISTS (SELECT 1 FROM sy WHERE sy.request_id = q.request_id AND sy.part_name = r.part_name)),
al AS (SELECT * FROM ex UNION ALL SELECT * FROM sy UNION ALL SELECT * FROM ge),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, src, w) AS position FROM al)
SELECT request_id, position::INTEGER AS position, part_name, match_type, confidence::DOUBLE AS confidence,
       {_price_sql('rk.car_model', 'rk.part_name')} AS estimated_cost
FROM rk WHERE position <= 5"""

PARTS_BY_ITEM_SQL = f"""
WITH q AS (SELECT * FROM parts_requests WHERE maintenance_item IS NOT NULL AND maintenance_item <> ''),
h AS (SELECT q.request_id, q.car_model, r.kind, r.part_name, r.ord
      FROM q JOIN part_rules r ON r.kind IN ('phrase', 'keyword') AND r.pattern IS NOT NULL
                             AND contains(q.maintenance_item, r.pattern)),
ph AS (SELECT request_id, car_model, part_name, 1 AS src, ord AS w, 0.8 AS confidence,
              '维修项目匹配' AS match_type FROM h WHERE kind = 'phrase'),
kw AS (SELECT request_id, car_model, part_name, 2 AS src, ord AS w, 0.6 AS confidence, '关键词匹配' AS match_type
       FROM (SELECT *, row_number() OVER (PARTITION BY request_id, part_name ORDER BY ord) AS k
             FROM h WHERE kind = 'keyword') x
       WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM ph WHERE ph.request_id = x.request_id AND ph.part_name = x.part_name)),
al AS (SELECT * FROM ph UNION ALL SELECT * FROM kw),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, src, w) AS position FROM al)
SELECT request_id, position::INTEGER AS position, part_name, match_type, confidence::DOUBLE AS confidence,
       {_price_sql('rk.car_model', 'rk.part_name')} AS estimated_cost
FROM rk WHERE position <= 5"""

PARTS_RECOMMENDATIONS_SQL = f"""
WITH m AS (SELECT *, 1 AS src FROM ({PARTS_BY_CODE_SQL}) UNION ALL SELECT *, 2 FROM ({PARTS_BY_ITEM_SQL})),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, part_name ORDER BY src, position) AS f
                     FROM m) WHERE f = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, src, position) AS rank FROM k),
t AS (SELECT request_id, count(*) AS total, avg(confidence) FILTER (WHERE rank <= 3) AS c3 FROM r GROUP BY 1)
SELECT r.request_id, r.rank::INTEGER AS rank, r.part_name, r.match_type, r.confidence, r.estimated_cost,
       t.total::BIGINT AS total_recommendations, coalesce(round(t.c3, 2), 0.0)::DOUBLE AS recommendation_confidence
FROM r JOIN t ON r.request_id = t.request_id WHERE r.rank <= 8"""
