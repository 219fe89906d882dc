"""Faults that come back, vehicle records and surges on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

from wrenchlake.operators.surges import fault_surges
from wrenchlake.operators.vehicles import follow_on_faults, garage_overview, repair_success_rates, repeat_faults, vehicle_history
from wrenchlake.sources.tables import FAULT_VEHICLES, FAULTS, REPAIRS, SERVICE_VEHICLES, SERVICES, TECHNICIANS, VEHICLES

DAY = dt.datetime(2024, 1, 1)
hours = lambda n: DAY + dt.timedelta(hours=n)


def tables(spark, faults, repairs):
    """``faults``: id, vehicle, code, hour; ``repairs``: id, fault, hour, item."""
    return (spark.createDataFrame([(f, c, "x", "m", 1, hours(h)) for f, _, c, h in faults], FAULTS),
            spark.createDataFrame([(m, f, i, None, None, hours(h), "completed", None) for m, f, h, i in repairs], REPAIRS),
            spark.createDataFrame(list({f: (f, v) for f, v, *_ in faults}.values()), FAULT_VEHICLES))


def test_edges_of_the_return_time(spark):
    faults = [("F1", 1, "P1", 0), ("F2", 1, "P1", 10), ("F3", 1, "P1", 730), ("F4", 1, "P1", 731), ("F5", 2, "P1", 11), ("F6", 1, "P2", 11)]
    found = repeat_faults(*tables(spark, faults, [("M1", "F1", 10, "a")])).collect()
    assert [(r.fault_id, r.previous_fault_id, r.maintenance_id) for r in found] == [("F3", "F1", "M1")]  # exactly 720 hours; not 0, not 721


def test_own_repairs_are_passed_over(spark):
    """The latest repair is the fault's own, so the one before it counts."""
    faults = [("F1", 1, "P1", 0), ("F2", 1, "P1", 50), ("F2", 1, "P1", 50)]
    found = repeat_faults(*tables(spark, faults, [("M1", "F1", 5, "a"), ("M2", "F1", 5, "b"), ("M3", "F2", 20, "c"), ("M4", "F2", 21, "c")])).collect()
    assert [(r.fault_id, r.maintenance_id, r.repaired_at) for r in found] == [("F2", "M2", hours(5))]


def test_a_repair_failed_even_if_a_later_one_explains_the_return(spark):
    faults = [("F1", 1, "P1", 0), ("F2", 1, "P1", 20), ("F3", 1, "P1", 40), ("F9", 7, "P9", 2000)]
    repairs = [("M1", "F1", 5, "a"), ("M2", "F2", 30, "b"), ("M3", "F3", 50, "b"), ("M4", "F9", 1990, "a")]
    rates = {(r.fault_code, r.maintenance_item): (r.completed_repairs, r.failed_repairs, r.success_rate)
             for r in repair_success_rates(*tables(spark, faults, repairs)).collect()}
    assert rates == {("P1", "a"): (1, 1, 0.0), ("P1", "b"): (2, 1, 0.5)}


def test_a_vehicle_with_very_many_records(spark):
    """30,000 faults and repairs of one vehicle would be 900 million pairs."""
    n = 30_000
    faults = [(f"F{k}", 1, "P1", k) for k in range(n)]
    repairs = [(f"M{k}", f"F{k}", k, "a") for k in range(n)]
    assert repeat_faults(*tables(spark, faults, repairs)).count() == n - 1
    rate = repair_success_rates(*tables(spark, faults, repairs)).first()
    assert (rate.completed_repairs, rate.failed_repairs) == (n - 720, n - 720)


def test_records_of_vehicles(spark):
    fault = ("F1", "P1", "noise", "m", 500, DAY)
    faults = spark.createDataFrame([fault, fault, (*fault[:4], 700, DAY), ("F2", "P1", "lost", "m", 9, DAY)], FAULTS)
    repairs = spark.createDataFrame([("M1", "F1", "fix", None, Decimal(10), DAY, "completed", "w"), ("M1", "F1", "fix", None, Decimal(10), DAY, "completed", "w"),
                                     ("M2", "F8", "orphan", None, None, None, "pending", None)], REPAIRS)
    services = spark.createDataFrame([("S1", "m", 600, "oil", DAY, None), ("S2", "m", None, "oil", DAY, None)], SERVICES)
    vehicles = spark.createDataFrame([(1, "ann", "m"), (2, None, None)], VEHICLES)
    of_faults = spark.createDataFrame([("F1", 1), ("F2", None), ("F8", 3)], FAULT_VEHICLES)
    of_services = spark.createDataFrame([("S1", 1), ("S2", 1)], SERVICE_VEHICLES)
    technicians = spark.createDataFrame([("M1", "bo")], TECHNICIANS)
    events = vehicle_history(faults, repairs, services, vehicles, of_faults, of_services, technicians).collect()
    assert sorted((r.vehicle_id, r.username or "", r.record_id, r.mileage or 0, r.technician or "") for r in events) == [
        (1, "ann", "F1", 500, ""), (1, "ann", "F1", 700, ""), (1, "ann", "M1", 0, "bo"), (1, "ann", "S1", 600, ""), (1, "ann", "S2", 0, ""), (3, "", "M2", 0, "")]
    garages = {r.vehicle_id: tuple(r)[3:] for r in garage_overview(vehicles, of_faults, of_services, faults, repairs, services).collect()}
    assert garages == {1: (700, 600, 100, 1, 0, 10.0), 2: (None, None, None, 0, 0, 0.0)}


def test_surges_count_absent_months_as_zero(spark):
    months = [(1, "F1"), (2, "F2"), (5, "F3"), (5, "F3"), (5, "F4"), (9, "F5")]
    faults = spark.createDataFrame([(f, None, None, "m", None, dt.datetime(2023, m, 3)) for m, f in months] + [("F6", None, None, "m", None, None)], FAULTS)
    assert [tuple(r)[2:] for r in fault_surges(faults).orderBy("year_month").collect()] == [
        ("2023-01", 1, None, None), ("2023-02", 1, None, None), ("2023-05", 2, 1 / 3, 6.0), ("2023-09", 1, 0.0, None)]


def test_faults_that_follow_others(spark):
    """P2 comes exactly 2,160 hours after F1, one hour too late for F0, and at the time of F4."""
    rows = [("F0", 1, "P1", -1), ("F1", 1, "P1", 0), ("F2", 1, "P2", 2160), ("F4", 1, "P3", 2160), ("F5", 2, "P1", 0), ("F5", 2, "P2", 5)]
    faults, _, links = tables(spark, rows + rows[:2], [("M1", "F1", 1, "a")])
    found = {(r.fault_code, r.next_code): (r.followed_count, r.share, r.usual_share) for r in follow_on_faults(faults, links).collect()}
    assert found == {("P1", "P2"): (1, 1 / 3, 1 / 4), ("P1", "P3"): (1, 1 / 3, 1 / 5)}
    assert follow_on_faults(faults.limit(0), links).count() == 0
