"""What happens to single vehicles: their records, and faults that come back.

Faults and services name their vehicle through link tables, repairs through the
fault they fix.  Ids are compared exactly; records without a vehicle belong to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A fault that comes back within this time after a repair wasn't cured by it.
RETURN = "INTERVAL 720 HOURS"
# Faults this long after another may have the same root.
FOLLOW = "INTERVAL 2160 HOURS"
FAULT_KEY = ["vehicle_id", "car_model", "fault_code"]


def _of_vehicle(records: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Records that have a vehicle, with its ``vehicle_id``."""
    return records.join(links.where(F.col("vehicle_id").isNotNull()), key)


# ------------------------------------------------------------- repeated faults

def _keyed_faults(faults: DataFrame, fault_vehicles: DataFrame) -> DataFrame:
    """(fault_id, vehicle_id, car_model, fault_code, fault_time), each once."""
    rows = faults.select("fault_id", "car_model", "fault_code", "fault_time").dropna(subset=["car_model", "fault_code"]).distinct()
    return _of_vehicle(rows, fault_vehicles, "fault_id")


def _completed(repairs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Completed repairs with the vehicle, model and code of their fault: a row per
    version of it that differs in these."""
    done = repairs.where((F.col("status") == "completed") & F.col("maintenance_time").isNotNull()).select(
        "maintenance_id", "fault_id", "maintenance_item", "workshop", "maintenance_time").dropDuplicates(["maintenance_id"])
    return done.join(keyed.select("fault_id", *FAULT_KEY).distinct(), "fault_id")


def nearest_of_others(seekers: DataFrame, offers: DataFrame, keys: list[str], forward: bool = False) -> DataFrame:
    """``seekers`` with ``met``: the nearest earlier one of ``offers`` (with ``forward``, the
    nearest later one) that agrees in ``keys`` and has another ``id``; null if there is none.

    Both sides have the keys, ``id``, a time ``at`` and a struct ``row`` of all else; of
    several offers at one time, the one with the largest row counts (the smallest with
    ``forward``).  Times must differ.  Both sides are sorted together and read once: each
    offer knows the last one before it with another id, so a seeker that meets its own
    id takes that one, and no rows of a key are compared in pairs.
    """
    turn = (lambda c: F.col(c).desc()) if forward else F.col
    by_time = Window.partitionBy(*keys).orderBy(turn("at"), turn("row"), turn("id"))
    offer = F.struct("id", "at", "row")
    with_other = offers.select(*keys, "id", "at", "row", F.lag(offer).over(by_time).alias("before")).select(
        *keys, "id", "at", "row", F.last(F.when(F.col("before")["id"] != F.col("id"), F.col("before")), True).over(
            by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("other"))
    both = seekers.select(*keys, "at", F.struct("id", "row").alias("seeker")).unionByName(with_other.select(
        *keys, "at", "row", "id", F.struct(offer.alias("offer"), "other").alias("offered")), allowMissingColumns=True)
    # At equal times seekers come first, so that they don't meet these offers.
    order = Window.partitionBy(*keys).orderBy(turn("at"), F.col("offered").isNotNull(), turn("row"), turn("id")).rowsBetween(Window.unboundedPreceding, 0)
    met = F.last("offered", True).over(order)
    return both.withColumn("met", met).where("seeker is not null").select(*keys, "seeker.id", "at", "seeker.row", F.when(
        F.col("met.offer.id") != F.col("seeker.id"), F.col("met.offer")).otherwise(F.col("met.other")).alias("met"))


def repeat_faults(faults: DataFrame, repairs: DataFrame, fault_vehicles: DataFrame) -> DataFrame:
    """Faults that came back within 30 days of a completed repair, with the latest such repair.

    A fault comes back when another fault of the same vehicle, car model and code was
    repaired before it.  Copies of a fault give one row.
    """
    keyed = _keyed_faults(faults, fault_vehicles)
    seekers = keyed.where(F.col("fault_time").isNotNull()).select(*FAULT_KEY, F.col("fault_id").alias("id"), F.col("fault_time").alias("at"), F.lit(0).alias("row"))
    offers = _completed(repairs, keyed).select(*FAULT_KEY, F.col("fault_id").alias("id"), F.col("maintenance_time").alias("at"), F.struct(
        "maintenance_id", "maintenance_item", "workshop").alias("row"))
    return nearest_of_others(seekers, offers, FAULT_KEY).where(F.col("at") <= F.col("met.at") + F.expr(RETURN)).select(
        F.col("id").alias("fault_id"), "car_model", "fault_code", F.col("at").alias("fault_time"), "vehicle_id", F.col("met.id").alias(
            "previous_fault_id"), "met.row.maintenance_id", F.col("met.at").alias("repaired_at"), "met.row.maintenance_item", "met.row.workshop")


def repair_success_rates(faults: DataFrame, repairs: DataFrame, fault_vehicles: DataFrame) -> DataFrame:
    """Per fault code and repair item, how many completed repairs the fault did not come back after.

    Repairs in the last 30 days of the fault table aren't judged: their faults may
    still return.
    """
    keyed = _keyed_faults(faults, fault_vehicles)
    offers = keyed.where(F.col("fault_time").isNotNull()).select(*FAULT_KEY, F.col("fault_id").alias("id"), F.col("fault_time").alias("at"), F.lit(0).alias("row"))
    last = faults.agg((F.max("fault_time") - F.expr(RETURN)).alias("last"))
    judged = _completed(repairs, keyed).join(F.broadcast(last), F.col("maintenance_time") <= F.col("last"))
    seekers = judged.select(*FAULT_KEY, F.col("fault_id").alias("id"), F.col("maintenance_time").alias("at"), F.struct(
        "maintenance_id", "maintenance_item").alias("row"))
    failed = F.coalesce(F.col("met.at") <= F.col("at") + F.expr(RETURN), F.lit(False))
    return nearest_of_others(seekers, offers, FAULT_KEY, forward=True).groupBy("row", "fault_code").agg(F.max(failed).alias("failed")).groupBy(
        "fault_code", F.col("row.maintenance_item").alias("maintenance_item")).agg(
        F.count("*").alias("completed_repairs"), F.count_if("failed").alias("failed_repairs")).withColumn(
        "success_rate", 1 - F.col("failed_repairs") / F.col("completed_repairs"))


def follow_on_faults(faults: DataFrame, fault_vehicles: DataFrame) -> DataFrame:
    """How often each fault code is followed by another on the same vehicle within 90 days.

    ``share`` of the faults with ``fault_code`` are followed by ``next_code``; ``lift``
    compares it with the faults of all codes but ``next_code``.  For every fault, the
    nearest later one is looked up per code that its vehicle ever showed, so a vehicle
    with many faults costs faults times codes and is spread over its codes.
    """
    rows = faults.select("fault_id", "fault_code", "fault_time").dropna().distinct()
    found = _of_vehicle(rows, fault_vehicles, "fault_id").select(
        "vehicle_id", "fault_code", F.col("fault_id").alias("id"), F.col("fault_time").alias("at"))
    codes = found.select("vehicle_id", F.col("fault_code").alias("next_code")).distinct()
    seekers = found.join(codes, "vehicle_id").where("fault_code != next_code").select(
        "vehicle_id", "next_code", "id", "at", F.struct("fault_code").alias("row"))
    offers = found.select("vehicle_id", F.col("fault_code").alias("next_code"), "id", "at", F.lit(0).alias("row"))
    followed = nearest_of_others(seekers, offers, ["vehicle_id", "next_code"], forward=True).where(
        F.col("met.at") <= F.col("at") + F.expr(FOLLOW)).groupBy(F.col("row.fault_code").alias("fault_code"), "next_code").agg(
        F.count("*").alias("followed_count"))
    totals = found.groupBy("fault_code").agg(F.count("*").alias("n")).withColumn("of_all", F.sum("n").over(Window.partitionBy(F.lit(0))))
    usual = followed.groupBy("next_code").agg(F.sum("followed_count").alias("followed")).join(
        totals.withColumnRenamed("fault_code", "next_code"), "next_code").select(
        "next_code", (F.col("followed") / (F.col("of_all") - F.col("n"))).alias("usual_share"))
    return followed.join(totals.select("fault_code", "n"), "fault_code").join(usual, "next_code").select(
        "fault_code", "next_code", "followed_count", (F.col("followed_count") / F.col("n")).alias("share"), "usual_share").withColumn(
        "lift", F.col("share") / F.col("usual_share"))


# ------------------------------------------------------------- vehicle records

def vehicle_history(faults: DataFrame, repairs: DataFrame, services: DataFrame, vehicles: DataFrame,
                    fault_vehicles: DataFrame, service_vehicles: DataFrame, technicians: DataFrame) -> DataFrame:
    """Every fault, repair and service of a known vehicle, with the vehicle's owner.

    Copies of a record count once; versions that differ stay.
    """
    record = lambda kind, key, time, text: [F.lit(kind).alias("record_type"), F.col(key).alias("record_id"), F.col(time).alias(
        "event_time"), F.col(text).alias("description")]
    of_faults = _of_vehicle(faults.distinct(), fault_vehicles, "fault_id").select(
        "vehicle_id", *record("fault", "fault_id", "fault_time", "fault_phenomenon"), "mileage")
    of_repairs = _of_vehicle(repairs.distinct(), fault_vehicles, "fault_id").join(technicians, "maintenance_id", "left").select(
        "vehicle_id", *record("repair", "maintenance_id", "maintenance_time", "maintenance_item"), F.col("maintenance_cost").alias("cost"),
        "status", "workshop", "technician")
    of_services = _of_vehicle(services.distinct(), service_vehicles, "maintenance_id").select(
        "vehicle_id", *record("service", "maintenance_id", "maintenance_time", "maintenance_item"), "mileage")
    events = of_faults.unionByName(of_services).unionByName(of_repairs, allowMissingColumns=True)
    return events.join(vehicles.select("vehicle_id", "username"), "vehicle_id", "left").select(
        "vehicle_id", "username", "record_type", "record_id", "event_time", "mileage", "description", "cost", "status", "workshop", "technician")


def garage_overview(vehicles: DataFrame, fault_vehicles: DataFrame, service_vehicles: DataFrame,
                    faults: DataFrame, repairs: DataFrame, services: DataFrame) -> DataFrame:
    """Per vehicle: mileage, distance since the last service, faults, pending repairs and money spent.

    Records are added up per fault or service before they meet their vehicle, so
    copies count once.
    """
    per_fault = _of_vehicle(faults.groupBy("fault_id").agg(F.max("mileage").alias("mileage")), fault_vehicles, "fault_id").select(
        "vehicle_id", "mileage", F.lit(1).alias("fault"))
    per_service = _of_vehicle(services.select("maintenance_id", "mileage"), service_vehicles, "maintenance_id").select(
        "vehicle_id", "mileage", F.col("mileage").alias("service_mileage"))
    done = F.col("status") == "completed"
    per_repair = _of_vehicle(repairs.select("maintenance_id", "fault_id", "status", "maintenance_cost").dropDuplicates(["maintenance_id"]).groupBy(
        "fault_id").agg(F.count_if(F.col("status") == "pending").alias("pending"), F.sum(F.when(done, F.col("maintenance_cost"))).alias("cost")),
        fault_vehicles, "fault_id").select("vehicle_id", "pending", "cost")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    sums = per_fault.unionByName(per_service, allowMissingColumns=True).unionByName(per_repair, allowMissingColumns=True).groupBy("vehicle_id").agg(
        F.max("mileage").alias("current_mileage"), F.max("service_mileage").alias("last_service_mileage"),
        total("fault").alias("fault_count"), total("pending").alias("pending_repairs"), total("cost").cast("double").alias("repair_cost"))
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return vehicles.select("vehicle_id", "username", "car_model").join(sums, "vehicle_id", "left").select(
        "vehicle_id", "username", "car_model", "current_mileage", "last_service_mileage", (F.col("current_mileage").cast("bigint") - F.col(
            "last_service_mileage")).alias("km_since_service"), zero("fault_count", "bigint"), zero("pending_repairs", "bigint"), zero("repair_cost", "double"))


# Reference SQL (DuckDB).
_KEYED_SQL = """
WITH keyed AS (
  SELECT DISTINCT f.fault_id, v.vehicle_id, f.car_model, f.fault_code, f.fault_time
  FROM fault_records f JOIN fault_vehicles v USING (fault_id)
  WHERE v.vehicle_id IS NOT NULL AND f.car_model IS NOT NULL AND f.fault_code IS NOT NULL),
completed AS (
  SELECT DISTINCT ON (maintenance_id) * FROM repair_records
  WHERE status = 'completed' AND maintenance_time IS NOT NULL),
pairs AS (
  SELECT k.*, r.fault_id AS previous_fault_id, r.maintenance_id, r.maintenance_time AS repaired_at, r.maintenance_item, r.workshop
  FROM completed r JOIN (SELECT DISTINCT fault_id, vehicle_id, car_model, fault_code FROM keyed) p ON r.fault_id = p.fault_id
  JOIN keyed k ON k.vehicle_id = p.vehicle_id AND k.car_model = p.car_model AND k.fault_code = p.fault_code AND k.fault_id <> p.fault_id
  WHERE k.fault_time > r.maintenance_time AND k.fault_time <= r.maintenance_time + INTERVAL 720 HOURS)"""
REPEAT_FAULTS_SQL = _KEYED_SQL + """
SELECT fault_id, car_model, fault_code, fault_time, vehicle_id, previous_fault_id, maintenance_id, repaired_at, maintenance_item, workshop
FROM pairs QUALIFY row_number() OVER (PARTITION BY fault_id, car_model, fault_code, fault_time ORDER BY repaired_at DESC, maintenance_id DESC) = 1"""
REPAIR_SUCCESS_RATES_SQL = _KEYED_SQL + """
SELECT fault_code, maintenance_item, count(*) AS completed_repairs, count(*) FILTER (WHERE failed) AS failed_repairs,
       1 - count(*) FILTER (WHERE failed) / count(*) AS success_rate
FROM (SELECT DISTINCT p.fault_code, r.maintenance_id, r.maintenance_item,
             EXISTS (SELECT 1 FROM pairs x WHERE x.maintenance_id = r.maintenance_id AND x.fault_code = p.fault_code) AS failed
      FROM completed r JOIN keyed p ON r.fault_id = p.fault_id
      WHERE r.maintenance_time <= (SELECT max(fault_time) - INTERVAL 720 HOURS FROM fault_records))
GROUP BY 1, 2"""
FOLLOW_ON_FAULTS_SQL = """
WITH f AS (SELECT DISTINCT fault_id, fault_code, fault_time, vehicle_id FROM fault_records JOIN fault_vehicles USING (fault_id)
           WHERE fault_code IS NOT NULL AND fault_time IS NOT NULL AND vehicle_id IS NOT NULL),
p AS (SELECT fault_code, next_code, count(*) AS n FROM (
        SELECT DISTINCT a.*, b.fault_code AS next_code FROM f a JOIN f b ON a.vehicle_id = b.vehicle_id AND a.fault_id <> b.fault_id
        AND a.fault_code <> b.fault_code AND b.fault_time > a.fault_time AND b.fault_time <= a.fault_time + INTERVAL 2160 HOURS) GROUP BY 1, 2),
shares AS (SELECT fault_code, next_code, n AS followed_count, n / (SELECT count(*) FROM f WHERE f.fault_code = p.fault_code) AS share,
                  sum(n) OVER (PARTITION BY next_code) / (SELECT count(*) FROM f WHERE f.fault_code <> p.next_code) AS usual_share FROM p)
SELECT *, share / usual_share AS lift FROM shares"""
VEHICLE_HISTORY_SQL = """
SELECT e.vehicle_id, v.username, record_type, record_id, event_time, mileage, description, cost, status, workshop, technician FROM (
  SELECT vehicle_id, 'fault' AS record_type, fault_id AS record_id, fault_time AS event_time, mileage, fault_phenomenon AS description,
         NULL AS cost, NULL AS status, NULL AS workshop, NULL AS technician
  FROM (SELECT DISTINCT * FROM fault_records) JOIN fault_vehicles USING (fault_id)
  UNION ALL
  SELECT vehicle_id, 'repair', maintenance_id, maintenance_time, NULL, maintenance_item, maintenance_cost, status, workshop, technician
  FROM (SELECT DISTINCT * FROM repair_records) JOIN fault_vehicles USING (fault_id) LEFT JOIN repair_technicians USING (maintenance_id)
  UNION ALL
  SELECT vehicle_id, 'service', maintenance_id, maintenance_time, mileage, maintenance_item, NULL, NULL, NULL, NULL
  FROM (SELECT DISTINCT * FROM service_records) JOIN service_vehicles USING (maintenance_id)) e
LEFT JOIN vehicles v ON v.vehicle_id = e.vehicle_id WHERE e.vehicle_id IS NOT NULL"""
GARAGE_OVERVIEW_SQL = """
WITH f AS (SELECT vehicle_id, max(mileage) AS km, count(DISTINCT fault_id) AS n FROM fault_records JOIN fault_vehicles USING (fault_id) GROUP BY 1),
s AS (SELECT vehicle_id, max(mileage) AS km FROM service_records JOIN service_vehicles USING (maintenance_id) GROUP BY 1),
r AS (SELECT vehicle_id, count(*) FILTER (WHERE status = 'pending') AS pending, sum(maintenance_cost) FILTER (WHERE status = 'completed') AS cost
      FROM (SELECT DISTINCT ON (maintenance_id) * FROM repair_records) JOIN fault_vehicles USING (fault_id) GROUP BY 1)
SELECT v.vehicle_id, username, car_model, greatest(f.km, s.km) AS current_mileage, s.km AS last_service_mileage,
       greatest(f.km, s.km)::BIGINT - s.km AS km_since_service, coalesce(f.n, 0) AS fault_count,
       coalesce(r.pending, 0) AS pending_repairs, coalesce(r.cost, 0)::DOUBLE AS repair_cost
FROM vehicles v LEFT JOIN f USING (vehicle_id) LEFT JOIN s USING (vehicle_id) LEFT JOIN r USING (vehicle_id)"""
