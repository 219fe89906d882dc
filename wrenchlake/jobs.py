"""Ready-to-run jobs over a folder of workshop tables.

Each job takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(tables, quarantines, exports, streams) write under a fresh folder in the
session's shared checkpoint folder and return the rows they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wrenchlake.operators import accounts as ACC
from wrenchlake.operators import analysis as A
from wrenchlake.operators import approx as AP
from wrenchlake.operators import dashboard as D
from wrenchlake.operators import history as H
from wrenchlake.operators import intervals as IV
from wrenchlake.operators import matching as M
from wrenchlake.operators import parts as P
from wrenchlake.operators import patterns as PT
from wrenchlake.operators import quality as Q
from wrenchlake.operators import recommend as R
from wrenchlake.operators import surges as SU
from wrenchlake.operators import vehicles as V
from wrenchlake.plans import accounts as PA
from wrenchlake.plans import catalog as C
from wrenchlake.plans import ingest as I
from wrenchlake.plans import reports as RP
from wrenchlake.session import new_work_dir
from wrenchlake.sources.tables import SCHEMAS, Workshop
from wrenchlake.streaming import jobs as S

# Parameters of the dashboard views.
ACTIVE_DAY = "2024-12-30"
HISTORY_FILTER = {"car": "大众", "status": "completed", "days": 30, "as_of": "2024-12-31"}


def _ws(spark: SparkSession, data_dir: str) -> Workshop:
    return Workshop(spark, data_dir)


# ------------------------------------------------------------------ analysis

def category_stats(spark, data_dir):
    """Faults per known category: row count, mean and sample deviation of mileage."""
    w = _ws(spark, data_dir)
    return A.category_stats(w.faults, w.categories)


def category_stats_dense(spark, data_dir):
    """Every category in display order (P, C, B first), zeros for empty ones, rounded."""
    w = _ws(spark, data_dir)
    return A.category_stats_dense(w.faults, w.categories)


def category_stats_extended(spark, data_dir):
    """Rounded category statistics with service links and a catch-all 其他故障 row."""
    w = _ws(spark, data_dir)
    return A.category_stats_extended(w.faults, w.services, w.categories)


def category_service_links(spark, data_dir):
    """Per category: distinct car models affected and the services of those models."""
    w = _ws(spark, data_dir)
    return A.category_service_links(w.faults, w.services, w.categories)


def category_share(spark, data_dir):
    """Each category's percentage of all faults, catch-all row included."""
    return A.category_share(category_stats_extended(spark, data_dir))


def classify_codes(spark, data_dir):
    """Every fault with its category name, 其他故障 for unknown, empty or null codes."""
    w = _ws(spark, data_dir)
    return A.classify_codes(w.faults, w.categories)


def faults_with_category(spark, data_dir):
    """Faults whose code prefix is a known category, with its name."""
    w = _ws(spark, data_dir)
    return A.faults_with_category(w.faults, w.categories)


def faults_by_code_prefix(spark, data_dir):
    """Faults whose code starts with none of the known prefixes."""
    w = _ws(spark, data_dir)
    return A.faults_by_code_prefix(w.faults, w.categories)


def faults_with_repairs(spark, data_dir):
    """Every fault row paired with every repair row of the same fault id."""
    w = _ws(spark, data_dir)
    return A.faults_with_repairs(w.faults, w.repairs)


def repair_facts(spark, data_dir):
    """Fault-repair pairs of known categories: the base of the code report."""
    w = _ws(spark, data_dir)
    return A.repair_facts(w.faults, w.repairs, w.categories)


def code_stats(spark, data_dir):
    """Per category and code: repairs, cost range and every solution used (with repeats)."""
    w = _ws(spark, data_dir)
    return A.code_stats(w.faults, w.repairs, w.categories)


def code_stats_distinct(spark, data_dir):
    """Per category and code, unknown codes as 其他故障: repairs, cost range, distinct solutions."""
    w = _ws(spark, data_dir)
    return A.code_stats_distinct(w.faults, w.repairs, w.categories)


def code_stats_with_symptom(spark, data_dir):
    """Per category and code: repairs, cost range and the first reported symptom."""
    w = _ws(spark, data_dir)
    return A.code_stats_with_symptom(w.faults, w.repairs, w.categories)


def monthly_cost_trend(spark, data_dir):
    """Repairs, mean and total cost per calendar month of the repair time."""
    return A.monthly_cost_trend(_ws(spark, data_dir).repairs)


def model_stats(spark, data_dir):
    """Per car model: repairs, mean cost, repair-weighted mean mileage and codes seen."""
    w = _ws(spark, data_dir)
    return A.model_stats(w.faults, w.repairs)


def model_stats_with_services(spark, data_dir):
    """Per repaired car model: repairs, mean cost and mileage, and its service count."""
    w = _ws(spark, data_dir)
    return A.model_stats_with_services(w.faults, w.repairs, w.services)


def category_cost(spark, data_dir):
    """Per known category: repair count and mean repair cost."""
    w = _ws(spark, data_dir)
    return A.category_cost(w.faults, w.repairs, w.categories)


# ----------------------------------------------------------------- dashboard

def top_codes(spark, data_dir):
    """The ten fault codes with most repairs, ranked."""
    return D.top_codes(code_stats_distinct(spark, data_dir))


def top_models(spark, data_dir):
    """The ten car models with most repairs, ranked, with mean cost."""
    return D.top_models(model_stats_with_services(spark, data_dir))


def headline_kpis(spark, data_dir):
    """Dashboard headline: total faults, categories, models and typical per-code cost."""
    return D.headline_kpis(category_stats_extended(spark, data_dir),
                           model_stats_with_services(spark, data_dir),
                           code_stats_with_symptom(spark, data_dir))


def cost_extremes(spark, data_dir):
    """Lowest and highest positive per-code mean repair cost, rounded."""
    return D.cost_extremes(code_stats_with_symptom(spark, data_dir))


def cost_histogram(spark, data_dir):
    """Fault codes counted in five mean-cost bands, empty bands included."""
    return D.cost_histogram(code_stats_with_symptom(spark, data_dir))


def overall_stats(spark, data_dir):
    """Fault rows, repair rows and the mean cost over all repairs."""
    w = _ws(spark, data_dir)
    return D.overall_stats(w.faults, w.repairs)


def cost_tiers(spark, data_dir):
    """Repairs counted as economy, medium or high cost."""
    return D.cost_tiers(_ws(spark, data_dir).repairs)


def cost_dashboard(spark, data_dir):
    """All cost dashboard figures in one row."""
    w = _ws(spark, data_dir)
    return D.cost_dashboard(w.faults, w.repairs, code_stats_with_symptom(spark, data_dir))


# ------------------------------------------------------------------- quality

def quality_profile(spark, data_dir):
    """Distinct value counts of the three tables and the repair cost level."""
    w = _ws(spark, data_dir)
    return Q.quality_profile(w.faults, w.services, w.repairs)


def referential_integrity(spark, data_dir):
    """Share of repairs whose fault exists."""
    w = _ws(spark, data_dir)
    return Q.referential_integrity(w.repairs, w.faults)


def orphan_repairs(spark, data_dir):
    """Repairs pointing to a fault id that does not exist."""
    w = _ws(spark, data_dir)
    return Q.orphan_repairs(w.repairs, w.faults)


def data_quality_report(spark, data_dir):
    """Profile, integrity, shared models and duplicated ids in one row."""
    w = _ws(spark, data_dir)
    return Q.data_quality_report(w.faults, w.services, w.repairs)


def common_models(spark, data_dir):
    """Car models present in both faults and services."""
    w = _ws(spark, data_dir)
    return Q.common_models(w.faults, w.services)


def duplicate_fault_ids(spark, data_dir):
    """Fault ids on several rows, with row and distinct-version counts."""
    return Q.duplicate_fault_ids(_ws(spark, data_dir).faults)


# ----------------------------------------------------------- matching, repair

def validate_requests(spark, data_dir):
    """Flags repair requests lacking a model, mileage or symptom."""
    return R.validate_requests(_ws(spark, data_dir).repair_requests)


def match_strict_faults(spark, data_dir):
    """Tier 1: same-model faults within 10,000 km whose text contains the symptom."""
    w = _ws(spark, data_dir)
    return M.match_strict_faults(w.repair_requests, w.faults)


def match_model_faults(spark, data_dir):
    """Tier 2: past faults of the same model whose text contains the symptom."""
    w = _ws(spark, data_dir)
    return M.match_model_faults(w.repair_requests, w.faults)


def match_symptom_faults(spark, data_dir):
    """Tier 3: past faults of any model whose text contains the symptom."""
    w = _ws(spark, data_dir)
    return M.match_symptom_faults(w.repair_requests, w.faults)


def similar_faults(spark, data_dir):
    """Each request's faults of its most specific matching tier."""
    w = _ws(spark, data_dir)
    return M.similar_faults(w.repair_requests, w.faults)


def match_services(spark, data_dir):
    """Services of the request's model within 5,000 km of its mileage."""
    w = _ws(spark, data_dir)
    return M.match_services(w.repair_requests, w.services)


def solution_stats(spark, data_dir):
    """Repair solutions used on each request's similar faults, with counts and costs."""
    w = _ws(spark, data_dir)
    return R.solution_stats(M.match_requests(w.repair_requests, w.faults), w.repairs)


def rank_solutions(spark, data_dir):
    """Each request's five best solutions by frequency and cost score."""
    return R.rank_solutions(solution_stats(spark, data_dir))


def suggest_services(spark, data_dir):
    """Routine services to suggest for each request, with cost and confidence."""
    w = _ws(spark, data_dir)
    return R.suggest_services(w.repair_requests, w.services)


def parts_from_history(spark, data_dir):
    """Parts from each request's top three solutions, stock parts if none qualify."""
    return R.parts_from_history(rank_solutions(spark, data_dir))


def recommendation_confidence(spark, data_dir):
    """Confidence of each request's answer from its matches and solutions."""
    w = _ws(spark, data_dir)
    matches = M.match_requests(w.repair_requests, w.faults)
    ranked = R.rank_solutions(R.solution_stats(matches, w.repairs))
    return R.recommendation_confidence(w.repair_requests, matches, ranked)


def fallback_recommendations(spark, data_dir):
    """The fixed get-a-diagnosis answer for every invalid request."""
    return R.fallback_recommendations(_ws(spark, data_dir).repair_requests)


def repair_recommendations_basic(spark, data_dir):
    """Five most frequent solutions from tier-1 faults, else tier-3 faults."""
    w = _ws(spark, data_dir)
    return R.repair_recommendations_basic(w.repair_requests, w.faults, w.repairs)


def repair_recommendations_full(spark, data_dir):
    """Full answer per request: ranked repairs, services, parts and confidence."""
    w = _ws(spark, data_dir)
    return R.repair_recommendations_full(w.repair_requests, w.faults, w.repairs, w.services)


# --------------------------------------------------------------------- parts

def price_parts(spark, data_dir):
    """Brand-adjusted price of every rule part for every requested car model."""
    w = _ws(spark, data_dir)
    return P.price_parts(w.parts_requests, w.rules, w.prices)


def parts_by_code(spark, data_dir):
    """Parts suggested by each request's fault code, top five."""
    w = _ws(spark, data_dir)
    return P.parts_by_code(w.parts_requests, w.rules, w.prices)


def parts_by_item(spark, data_dir):
    """Parts suggested by phrases and keywords in each request's repair text, top five."""
    w = _ws(spark, data_dir)
    return P.parts_by_item(w.parts_requests, w.rules, w.prices)


def parts_recommendations(spark, data_dir):
    """Merged code and text parts per request, top eight with a confidence."""
    return P.parts_recommendations(parts_by_code(spark, data_dir), parts_by_item(spark, data_dir))


# ------------------------------------------------------------------ accounts

def account_directory(spark, data_dir):
    """All accounts without secrets, with role and login labels."""
    return ACC.account_directory(_ws(spark, data_dir).accounts)


def account_stats(spark, data_dir):
    """Account totals by role and accounts active on the reporting day."""
    return ACC.account_stats(_ws(spark, data_dir).accounts, ACTIVE_DAY)


def registration_trend(spark, data_dir):
    """New accounts per month and the running total."""
    return ACC.registration_trend(_ws(spark, data_dir).accounts)


def account_registration(spark, data_dir):
    """Decides every signup; appends accepted ones, quarantines the rest with a reason."""
    w = _ws(spark, data_dir)
    out = new_work_dir(spark, "account_registration")
    w.accounts.write.parquet(f"{out}/accounts")
    return PA.register_accounts(spark, w.signups, w.accounts, f"{out}/accounts",
                                f"{out}/quarantine", f"{out}/outcomes")


def account_profile_merge(spark, data_dir):
    """Merges profile edits (latest non-null per field wins); rejects unknown users."""
    w = _ws(spark, data_dir)
    out = new_work_dir(spark, "account_profile_merge")
    return PA.merge_profiles(spark, w.accounts, w.edits, f"{out}/accounts", f"{out}/rejected")


def export_accounts_json(spark, data_dir):
    """Writes the account store as JSON documents keyed by username."""
    accounts = _ws(spark, data_dir).accounts
    out = new_work_dir(spark, "export_accounts_json")
    RP.export_text_lines(spark, ACC.account_documents(accounts), f"{out}/accounts")
    return ACC.accounts_json(accounts)


def account_edit_stream(spark, data_dir):
    """Applies profile edits arriving as a stream; restartable from its checkpoint."""
    w = _ws(spark, data_dir)
    out = new_work_dir(spark, "account_edit_stream")
    edits = S.table_stream(spark, data_dir, "account_edits")
    for q in S.account_edit_stream(edits, w.accounts, f"{out}/accounts", f"{out}/rejected",
                                   f"{out}/checkpoint"):
        q.awaitTermination()
    return S.read_output(spark, f"{out}/accounts", SCHEMAS["user_accounts"])


# ------------------------------------------------------------------- history

def repair_history_filter(spark, data_dir):
    """Owners' repair history for one car text, status and recent days."""
    w = _ws(spark, data_dir)
    return H.repair_history_filter(w.repairs, w.faults, **HISTORY_FILTER)


def decode_status_labels(spark, data_dir):
    """Repair counts per status with display labels."""
    return H.decode_status_labels(_ws(spark, data_dir).repairs)


def workshop_stats(spark, data_dir):
    """Per workshop: repairs, completion and cancellation counts, completed share and costs."""
    return H.workshop_stats(_ws(spark, data_dir).repairs)


# ------------------------------------------------------------ reports, loads

def fault_analysis_report(spark, data_dir):
    """Writes the basic four-section analysis report; returns section row counts."""
    w = _ws(spark, data_dir)
    out = new_work_dir(spark, "fault_analysis_report")
    return RP.fault_analysis_report(spark, w.faults, w.repairs, w.categories, out)


def fault_analysis_report_extended(spark, data_dir):
    """Writes the extended four-section report; returns section row counts."""
    w = _ws(spark, data_dir)
    out = new_work_dir(spark, "fault_analysis_report_extended")
    return RP.fault_analysis_report_extended(spark, w.faults, w.repairs, w.services,
                                             w.categories, out)


def export_report_json(spark, data_dir):
    """Writes the extended category section as JSON lines; returns the records."""
    out = new_work_dir(spark, "export_report_json")
    return RP.export_json_lines(spark, category_stats_extended(spark, data_dir), f"{out}/categories")


def _database(root):
    """A database of its own for the run that works in ``root``, so that no other
    load can change what this one returned."""
    return "workshop_" + root.rpartition("-")[2]


def setup_workshop_catalog(spark, data_dir):
    """Creates the workshop tables if missing and seeds the category dimension."""
    root = new_work_dir(spark, "setup_workshop_catalog")
    C.create_workshop_tables(spark, _database(root), root)
    return C.seed_categories(spark, _database(root), _ws(spark, data_dir).categories)


def load_workshop_snapshot(spark, data_dir):
    """Loads the three raw tables over their catalog tables; returns row counts."""
    w = _ws(spark, data_dir)
    root = new_work_dir(spark, "load_workshop_snapshot")
    return I.load_workshop_snapshot(spark, w.faults, w.repairs, w.services, _database(root), root)


def ingest_fault_records(spark, data_dir):
    """Loads clean faults, quarantining conflicting and undated ones."""
    w = _ws(spark, data_dir)
    root = new_work_dir(spark, "ingest_fault_records")
    report = I.ingest_fault_records(spark, w.faults, _database(root), root, f"{root}/quarantine")
    report.save(spark, f"{root}/load_report")
    return spark.table(f"`{_database(root)}`.`faults`")


def ingest_repair_records(spark, data_dir):
    """Loads distinct repairs, keeping and counting orphans."""
    w = _ws(spark, data_dir)
    root = new_work_dir(spark, "ingest_repair_records")
    report = I.ingest_repair_records(spark, w.repairs, w.faults, _database(root), root)
    report.save(spark, f"{root}/load_report")
    return spark.table(f"`{_database(root)}`.`repairs`")


def ingest_service_records(spark, data_dir):
    """Loads services as they are."""
    w = _ws(spark, data_dir)
    root = new_work_dir(spark, "ingest_service_records")
    report = I.ingest_service_records(spark, w.services, _database(root), root)
    report.save(spark, f"{root}/load_report")
    return spark.table(f"`{_database(root)}`.`services`")


def parse_fault_times(spark, data_dir):
    """Batch time text parsed strictly and leniently, side by side."""
    return I.parse_fault_times(_ws(spark, data_dir).fault_batch)


def append_fault_batch(spark, data_dir):
    """Appends parsed fault batches once each, safe to rerun after a stop."""
    out = new_work_dir(spark, "append_fault_batch")
    return I.append_fault_batches(spark, _ws(spark, data_dir).fault_batch, f"{out}/faults",
                                  f"{out}/committed_batches")


# ----------------------------------------------------------------- streaming

def fault_stream_dedup(spark, data_dir):
    """Keeps a faults table free of re-sent copies from a stream of fault rows."""
    out = new_work_dir(spark, "fault_stream_dedup")
    faults = S.table_stream(spark, data_dir, "fault_records")
    S.fault_stream_dedup(faults, f"{out}/faults", f"{out}/checkpoint").awaitTermination()
    return S.read_output(spark, f"{out}/faults", SCHEMAS["fault_records"]).select(*A.FAULT_COLUMNS)


def category_count_stream(spark, data_dir):
    """Running fault counts per category from a stream of fault rows."""
    out = new_work_dir(spark, "category_count_stream")
    faults = S.table_stream(spark, data_dir, "fault_records")
    S.category_count_stream(faults, _ws(spark, data_dir).categories, f"{out}/counts",
                            f"{out}/checkpoint").awaitTermination()
    return S.read_output(spark, f"{out}/counts", "category_name string, fault_count bigint")


def repair_cost_stream(spark, data_dir):
    """Monthly repair cost trend kept current from a stream of repairs."""
    out = new_work_dir(spark, "repair_cost_stream")
    repairs = S.table_stream(spark, data_dir, "repair_records")
    S.repair_cost_stream(repairs, f"{out}/monthly", f"{out}/checkpoint").awaitTermination()
    return S.read_output(spark, f"{out}/monthly", "year_month string, maintenance_count bigint, "
                         "avg_cost double, total_cost double")


# ---------------------------------------------------------- approximate, ML

def approx_models_per_code(spark, data_dir):
    """Rows and estimated distinct car models per fault code."""
    return AP.approx_models_per_code(_ws(spark, data_dir).faults)


def repair_cost_quantiles(spark, data_dir):
    """Approximate median and 90th-percentile repair cost per fault code."""
    w = _ws(spark, data_dir)
    return AP.repair_cost_quantiles(w.faults, w.repairs)


def fault_clusters(spark, data_dir):
    """K-means clusters of faults by code, model, mileage and cost, described."""
    w = _ws(spark, data_dir)
    return PT.fault_clusters(w.faults, w.repairs)


def model_part_affinity(spark, data_dir):
    """Learned top repair solutions for every car model (ALS)."""
    w = _ws(spark, data_dir)
    return PT.model_part_affinity(w.faults, w.repairs)


def service_intervals(spark, data_dir):
    """Kilometres between services per car model; negative ones go to a review table."""
    services = _ws(spark, data_dir).services
    out = new_work_dir(spark, "service_intervals")
    IV.negative_intervals(services).write.parquet(f"{out}/negative_intervals")
    return IV.service_intervals(services)


# ------------------------------------------------------------------ vehicles

def repeat_faults(spark, data_dir):
    """Faults that came back on a vehicle within 30 days of a completed repair."""
    w = _ws(spark, data_dir)
    return V.repeat_faults(w.faults, w.repairs, w.fault_vehicles)


def follow_on_faults(spark, data_dir):
    """Which fault codes tend to follow which on the same vehicle."""
    w = _ws(spark, data_dir)
    return V.follow_on_faults(w.faults, w.fault_vehicles)


def repair_success_rates(spark, data_dir):
    """How often each repair item cured each fault code for at least 30 days."""
    w = _ws(spark, data_dir)
    return V.repair_success_rates(w.faults, w.repairs, w.fault_vehicles)


def vehicle_history(spark, data_dir):
    """Writes all faults, repairs and services by vehicle, with the owners."""
    w = _ws(spark, data_dir)
    path = f"{new_work_dir(spark, 'vehicle_history')}/history"
    V.vehicle_history(w.faults, w.repairs, w.services, w.vehicles, w.fault_vehicles, w.service_vehicles, w.technicians).write.parquet(path)
    return spark.read.parquet(path)


def garage_overview(spark, data_dir):
    """Mileage, last service, pending repairs and money spent of every vehicle."""
    w = _ws(spark, data_dir)
    return V.garage_overview(w.vehicles, w.fault_vehicles, w.service_vehicles, w.faults, w.repairs, w.services)


def fault_surges(spark, data_dir):
    """Monthly faults per car model and code against the three months before."""
    return SU.fault_surges(_ws(spark, data_dir).faults)


def diagnose_symptoms(spark, data_dir):
    """The fault codes each request's symptom usually means; invalid patterns go to quarantine."""
    w = _ws(spark, data_dir)
    found, invalid = M.diagnose_symptoms(w.repair_requests, w.faults)
    invalid.write.parquet(f"{new_work_dir(spark, 'diagnose_symptoms')}/quarantine")
    return found


def catalog_dictionary(spark, data_dir):
    """Makes the workshop tables if missing, and lists what the catalog says about their columns."""
    root = new_work_dir(spark, "catalog_dictionary")
    C.create_workshop_tables(spark, _database(root), root)
    return C.data_dictionary(spark, _database(root))
