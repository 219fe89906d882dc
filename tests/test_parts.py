"""Parts rules: brand prices, code lists, item lists, the merged list."""

from decimal import Decimal

from tests.conftest import data_root
from wrenchlake.operators import parts as P
from wrenchlake.sources.tables import PARTS_REQUESTS, PART_PRICES, read_table


def rules_and_prices(spark):
    d = f"{data_root()}/sf0.01"
    return read_table(spark, d, "part_rules"), read_table(spark, d, "part_prices")


def test_brand_factors_and_default_price(spark):
    prices = spark.createDataFrame([("火花塞", Decimal("80.00"))], PART_PRICES)
    rules = spark.createDataFrame([("code", "P0301", "火花塞", 1), ("code", "P0301", "无价件", 2)],
                                  "kind string, pattern string, part_name string, ord int")
    req = spark.createDataFrame([(1, "P0301", None, m) for m in
                                 ["宝马3系", "丰田卡罗拉", "比亚迪汉", None, "", "大众宝马"]],
                                PARTS_REQUESTS)
    got = {(r.car_model, r.part_name): r.estimated_cost for r in P.price_parts(req, rules, prices).collect()}
    assert got[("宝马3系", "火花塞")] == 120.0
    assert got[("丰田卡罗拉", "火花塞")] == 80.0
    assert got[("比亚迪汉", "火花塞")] == 64.0
    assert got[(None, "火花塞")] == 80.0 and got[("", "火花塞")] == 80.0
    assert got[("大众宝马", "火花塞")] == 120.0          # premium wins over mainstream
    assert got[("比亚迪汉", "无价件")] == 80.0           # unknown part: 100 x 0.8
    assert len(got) == 12


def test_code_item_and_merged_lists(spark):
    rules, prices = rules_and_prices(spark)
    req = spark.createDataFrame([
        (1, "P0301", "更换火花塞和点火线圈", "丰田卡罗拉"),
        (2, "p0301", None, "丰田卡罗拉"),        # lower case: no exact or system parts
        (3, None, "", None),
        (4, "U0100", "检查线路并维修线路", "宝马X5"),
    ], PARTS_REQUESTS)
    by_code = P.parts_by_code(req, rules, prices)
    code1 = [(r.part_name, r.confidence, r.match_type) for r in
             by_code.where("request_id = 1").orderBy("position").collect()]
    assert code1 == [("点火线圈", 0.9, "精确匹配"), ("火花塞", 0.9, "精确匹配"), ("缸线", 0.9, "精确匹配"),
                     ("节温器", 0.7, "系统匹配"), ("水温传感器", 0.7, "系统匹配")]
    assert [r.part_name for r in by_code.where("request_id = 2").orderBy("position").collect()] == [
        "机油滤清器", "空气滤清器"]
    # U is not a system letter: exact parts, then generic ones.
    assert [r.part_name for r in by_code.where("request_id = 4").orderBy("position").collect()] == [
        "网关模块", "CAN线束", "控制单元", "机油滤清器", "空气滤清器"]
    by_item = P.parts_by_item(req, rules, prices)
    item1 = [(r.part_name, r.confidence) for r in by_item.where("request_id = 1").orderBy("position").collect()]
    assert item1 == [("火花塞", 0.8), ("点火线圈", 0.8), ("密封圈", 0.6)]
    # Two keywords give the same part: it is listed once, at the first keyword.
    item4 = [(r.part_name, r.confidence) for r in by_item.where("request_id = 4").orderBy("position").collect()]
    assert item4 == [("诊断设备", 0.6), ("线束插头", 0.6)]
    assert by_item.where("request_id in (2, 3)").count() == 0
    merged = P.parts_recommendations(by_code, by_item).where("request_id = 1").orderBy("rank").collect()
    assert [r.part_name for r in merged] == ["点火线圈", "火花塞", "缸线", "节温器", "水温传感器", "密封圈"]
    assert {r.total_recommendations for r in merged} == {6}
    assert {r.recommendation_confidence for r in merged} == {0.9}
    assert merged[0].estimated_cost == 230.0
