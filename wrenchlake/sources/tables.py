"""Schemas of the workshop tables and a reader for their Parquet files.

Every table is read with a declared schema, so a job never infers or merges
schemas and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS, MONEY = T.TimestampNTZType(), T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FAULTS = _schema(("fault_id", S), ("fault_code", S), ("fault_phenomenon", S),
                 ("car_model", S), ("mileage", I), ("fault_time", TS))
REPAIRS = _schema(("maintenance_id", S), ("fault_id", S), ("maintenance_item", S),
                  ("replaced_parts", S), ("maintenance_cost", MONEY),
                  ("maintenance_time", TS), ("status", S), ("workshop", S))
SERVICES = _schema(("maintenance_id", S), ("car_model", S), ("mileage", I),
                   ("maintenance_item", S), ("maintenance_time", TS),
                   ("last_maintenance_mileage", I))
FAULT_BATCH = _schema(("batch_no", I), ("fault_id", S), ("fault_code", S),
                      ("fault_phenomenon", S), ("car_model", S), ("mileage", I),
                      ("fault_time", S))
CATEGORIES = _schema(("fault_code_prefix", S), ("category_name", S), ("description", S))
PART_RULES = _schema(("kind", S), ("pattern", S), ("part_name", S), ("ord", I))
PART_PRICES = _schema(("part_name", S), ("base_cost", MONEY))
REPAIR_REQUESTS = _schema(("request_id", L), ("car_model", S), ("mileage", I), ("symptom", S))
PARTS_REQUESTS = _schema(("request_id", L), ("fault_code", S), ("maintenance_item", S),
                         ("car_model", S))
ACCOUNTS = _schema(("username", S), ("role", S), ("real_name", S), ("phone", S),
                   ("email", S), ("created_at", TS), ("last_login", TS))
SIGNUPS = _schema(("signup_id", L), ("username", S), ("role", S), ("real_name", S),
                  ("phone", S), ("email", S), ("submitted_at", TS))
EDITS = _schema(("edit_id", L), ("username", S), ("real_name", S), ("phone", S),
                ("email", S), ("edited_at", TS))
VEHICLES = _schema(("vehicle_id", L), ("username", S), ("car_model", S))
FAULT_VEHICLES = _schema(("fault_id", S), ("vehicle_id", L))
SERVICE_VEHICLES = _schema(("maintenance_id", S), ("vehicle_id", L))
TECHNICIANS = _schema(("maintenance_id", S), ("technician", S))

SCHEMAS: dict[str, T.StructType] = {
    "fault_records": FAULTS,
    "repair_records": REPAIRS,
    "service_records": SERVICES,
    "fault_batch": FAULT_BATCH,
    "fault_categories": CATEGORIES,
    "part_rules": PART_RULES,
    "part_prices": PART_PRICES,
    "repair_requests": REPAIR_REQUESTS,
    "parts_requests": PARTS_REQUESTS,
    "user_accounts": ACCOUNTS,
    "account_signups": SIGNUPS,
    "account_edits": EDITS,
    "vehicles": VEHICLES,
    "fault_vehicles": FAULT_VEHICLES,
    "service_vehicles": SERVICE_VEHICLES,
    "repair_technicians": TECHNICIANS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one workshop table, ``<data_dir>/<name>.parquet``, with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Workshop:
    """Lazy access to the workshop tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def faults(self) -> DataFrame:
        return self.table("fault_records")

    @property
    def repairs(self) -> DataFrame:
        return self.table("repair_records")

    @property
    def services(self) -> DataFrame:
        return self.table("service_records")

    @property
    def categories(self) -> DataFrame:
        return self.table("fault_categories")

    @property
    def rules(self) -> DataFrame:
        return self.table("part_rules")

    @property
    def prices(self) -> DataFrame:
        return self.table("part_prices")

    @property
    def repair_requests(self) -> DataFrame:
        return self.table("repair_requests")

    @property
    def parts_requests(self) -> DataFrame:
        return self.table("parts_requests")

    @property
    def accounts(self) -> DataFrame:
        return self.table("user_accounts")

    @property
    def signups(self) -> DataFrame:
        return self.table("account_signups")

    @property
    def edits(self) -> DataFrame:
        return self.table("account_edits")

    @property
    def fault_batch(self) -> DataFrame:
        return self.table("fault_batch")

    @property
    def vehicles(self) -> DataFrame:
        return self.table("vehicles")

    @property
    def fault_vehicles(self) -> DataFrame:
        return self.table("fault_vehicles")

    @property
    def service_vehicles(self) -> DataFrame:
        return self.table("service_vehicles")

    @property
    def technicians(self) -> DataFrame:
        return self.table("repair_technicians")


class CatalogWorkshop(Workshop):
    """The fact tables from the workshop database (bucketed by their join
    keys, see :mod:`wrenchlake.plans.catalog`), other tables from a folder."""

    CATALOG_NAMES = {"fault_records": "faults", "repair_records": "repairs",
                     "service_records": "services", "fault_categories": "categories"}

    def __init__(self, spark: SparkSession, database: str, data_dir: str | None = None):
        super().__init__(spark, data_dir or "")
        self.database = database

    def table(self, name: str) -> DataFrame:
        if name in self.CATALOG_NAMES:
            return self.spark.table(f"`{self.database}`.`{self.CATALOG_NAMES[name]}`")
        return super().table(name)
