"""The fault analysis reports, written as tables, and JSON exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchlake.operators import analysis as A

BASIC_SECTIONS = ["fault_category", "fault_reason", "cost_trend", "car_model_analysis"]
EXTENDED_SECTIONS = ["fault_category", "fault_reason", "cost_trend", "car_model"]


def _write_sections(spark: SparkSession, sections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the sections (into folders that must not exist yet) as
    independent Spark jobs submitted together, so small sections do not leave
    the cluster idle while another one runs.

    Every section reads its few columns itself.  The inputs' files were listed when
    they were opened, so all sections see the same rows, whichever executors are lost."""
    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    with ThreadPoolExecutor(max_workers=len(sections)) as pool:
        list(pool.map(write, sections.items()))
    counts = None
    for name in sections:
        c = (spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("section"), "row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def fault_analysis_report(spark: SparkSession, faults: DataFrame, repairs: DataFrame,
                          categories: DataFrame, out_dir: str) -> DataFrame:
    """Write the category, fault reason, cost trend and car model sections."""
    return _write_sections(spark, {
        "fault_category": A.category_stats(faults, categories),
        "fault_reason": A.code_stats(faults, repairs, categories),
        "cost_trend": A.monthly_cost_trend(repairs),
        "car_model_analysis": A.model_stats(faults, repairs),
    }, out_dir)


def fault_analysis_report_extended(spark: SparkSession, faults: DataFrame, repairs: DataFrame,
                                   services: DataFrame, categories: DataFrame,
                                   out_dir: str) -> DataFrame:
    """Write the extended sections: categories with the catch-all row and
    service links, codes with first symptoms, cost trend, models with services."""
    return _write_sections(spark, {
        "fault_category": A.category_stats_extended(faults, services, categories),
        "fault_reason": A.code_stats_with_symptom(faults, repairs, categories),
        "cost_trend": A.monthly_cost_trend(repairs),
        "car_model": A.model_stats_with_services(faults, repairs, services),
    }, out_dir)


def export_json_lines(spark: SparkSession, df: DataFrame, out_dir: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as JSON lines (null fields left out) and return the
    written records as text, one per row, in column ``record``."""
    df.write.mode(mode).json(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("record"))


def export_text_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Write a one-column text DataFrame as lines and read them back."""
    lines.write.mode(mode).text(out_dir)
    return spark.read.text(out_dir)


# Reference SQL (DuckDB): the row count of each section.
def _section_counts_sql(sections: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS section, count(*) AS row_count FROM ({sql})"
                               for name, sql in sections.items())


FAULT_ANALYSIS_REPORT_SQL = _section_counts_sql({
    "fault_category": A.CATEGORY_STATS_SQL, "fault_reason": A.CODE_STATS_SQL,
    "cost_trend": A.MONTHLY_COST_TREND_SQL, "car_model_analysis": A.MODEL_STATS_SQL})
FAULT_ANALYSIS_REPORT_EXTENDED_SQL = _section_counts_sql({
    "fault_category": A.CATEGORY_STATS_EXTENDED_SQL, "fault_reason": A.CODE_STATS_WITH_SYMPTOM_SQL,
    "cost_trend": A.MONTHLY_COST_TREND_SQL, "car_model": A.MODEL_STATS_WITH_SERVICES_SQL})
