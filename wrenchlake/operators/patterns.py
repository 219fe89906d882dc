"""Learned patterns in the repair history, with Spark ML.

Both models train on features that Spark aggregates from whole tables, and
score every row in Spark; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline as MLStages
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.operators.analysis import repairs_per_fault


def fault_features(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per fault row: code, model, mileage and its mean repair cost
    (unrepaired faults have cost 0).  Missing text becomes 'unknown' and a
    missing mileage 0, so every fault is clustered."""
    per_fault = repairs_per_fault(repairs).select(
        "fault_id", (F.col("_cost_sum").cast("double") / F.col("_cost_n")).alias("repair_cost"))
    def known(name):
        col = F.col(name)
        return F.when(col.isNull() | (F.trim(col) == ""), F.lit("unknown")).otherwise(col).alias(name)
    return (faults.select("fault_id", "fault_code", "car_model", "mileage")
            .join(per_fault, "fault_id", "left")
            .select("fault_id", known("fault_code"), known("car_model"),
                    F.coalesce(F.col("mileage").cast("double"), F.lit(0.0)).alias("mileage"),
                    F.coalesce("repair_cost", F.lit(0.0)).alias("repair_cost")))


def fault_clusters(faults: DataFrame, repairs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster faults by code, model, mileage and repair cost with k-means and
    describe each cluster: size, mean mileage and cost, dominant code and model.

    Codes and models are one-hot encoded, mileage and cost standardised, so no
    single feature dominates the distance.
    """
    features = fault_features(faults, repairs).persist(StorageLevel.MEMORY_AND_DISK)
    stages = [
        StringIndexer(inputCols=["fault_code", "car_model"], outputCols=["_code_i", "_model_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_code_i", "_model_i"], outputCols=["_code_v", "_model_v"]),
        VectorAssembler(inputCols=["mileage", "repair_cost"], outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_code_v", "_model_v", "_num_s"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id"),
    ]
    try:
        # The estimators pass over the features several times; they are kept
        # (spilling to disk) for the fit, and recomputed if an executor is lost.
        fitted = MLStages(stages=stages).fit(features)
    finally:
        features.unpersist()
    assigned = fitted.transform(features)
    summary = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("fault_rows"), F.avg("mileage").alias("avg_mileage"),
        F.avg("repair_cost").alias("avg_repair_cost"))
    return (summary.join(_dominant(assigned, "fault_code"), "cluster_id")
            .join(_dominant(assigned, "car_model"), "cluster_id")
            .select(F.col("cluster_id").cast("int").alias("cluster_id"), "fault_rows",
                    "avg_mileage", "avg_repair_cost", F.col("fault_code").alias("top_code"),
                    F.col("car_model").alias("top_model")))


def _dominant(assigned: DataFrame, column: str) -> DataFrame:
    counts = assigned.groupBy("cluster_id", column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("cluster_id").agg(
        F.max(F.struct("_n", F.col(column)))[column].alias(column))


def model_part_affinity(faults: DataFrame, repairs: DataFrame, k: int = 5, rank: int = 8,
                        seed: int = 7) -> DataFrame:
    """Rank repair solutions for every car model by learned affinity.

    Repair counts per (model, solution) are implicit feedback for ALS, whose
    factors let models with few records borrow from similar models.  Returns
    the top k solutions per model with the affinity score and the model's own
    count of that solution (0 for a solution it never used).
    """
    pairs = (faults.select("fault_id", "car_model").where(F.col("car_model").isNotNull())
             .join(repairs.select("fault_id", "maintenance_item")
                   .where(F.col("maintenance_item").isNotNull()), "fault_id")
             .groupBy("car_model", "maintenance_item").agg(F.count(F.lit(1)).alias("repairs")))
    indexer = StringIndexer(inputCols=["car_model", "maintenance_item"],
                            outputCols=["_model_i", "_item_i"]).fit(pairs)
    indexed = indexer.transform(pairs)
    als = ALS(userCol="_model_i", itemCol="_item_i", ratingCol="repairs", implicitPrefs=True,
              rank=rank, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(indexed.withColumn("repairs", F.col("repairs").cast("float")))
    recs = (model.recommendForAllUsers(k)
            .select("_model_i", F.posexplode("recommendations").alias("_pos", "_rec"))
            .select("_model_i", (F.col("_pos") + 1).alias("rank"),
                    F.col("_rec._item_i").alias("_item_i"),
                    F.col("_rec.rating").cast("double").alias("affinity")))
    models = indexed.select("_model_i", "car_model").distinct()
    items = indexed.select("_item_i", "maintenance_item").distinct()
    own = indexed.select("_model_i", "_item_i", "repairs")
    return (recs.join(models, "_model_i").join(items, "_item_i")
            .join(own, ["_model_i", "_item_i"], "left")
            .select("car_model", F.col("rank").cast("int").alias("rank"), "maintenance_item",
                    "affinity", F.coalesce("repairs", F.lit(0)).cast("bigint").alias("model_repairs")))



