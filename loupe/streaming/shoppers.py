"""Streaming assignment of incoming customers to segments, using a saved clustering model."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loupe.ml import load_model, model_exists, save_model
from loupe.ml.clustering import NearestCentre, kmeans
from loupe.plans.shoppers.records import KEY, load_shoppers
from loupe.plans.shoppers.segments import (
    FINAL_RESTARTS,
    NUM_SEGMENTS,
    build_shopper_points,
)
from loupe.runtime import resolve_output_folder
from loupe.streaming.replay import build_append_writer, replay

SHOPPER_SCHEMA = (
    "shopper_id bigint, age int, annual_income_k double, spending_score double"
)


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the customers as a stream that assigns each to one of five segments, numbered by age.

    Fits and saves the k-means model first if none exists.
    """
    folder = resolve_output_folder(spark, "stream_segment_assignment", output_dir)
    shoppers = load_shoppers(spark, data_dir)
    model_path = f"{folder}/model"
    if not model_exists(spark, model_path):
        with build_shopper_points(shoppers) as points:
            centroids = kmeans(points, [NUM_SEGMENTS], FINAL_RESTARTS)[
                NUM_SEGMENTS
            ].centres
        save_model(
            spark, PipelineModel([points.scaler, NearestCentre(centroids)]), model_path
        )
    replay(
        shoppers,
        SHOPPER_SCHEMA,
        folder,
        partial(assign_segments, model_path=model_path, folder=folder),
    )
    return spark.read.parquet(f"{folder}/assignments")


def assign_segments(
    shoppers: DataFrame, model_path: str, folder: str
) -> list[DataStreamWriter]:
    """Append each customer's nearest segment to ``assignments``. The segment is NULL if any feature is missing."""
    assigned = load_model(shoppers.sparkSession, model_path).transform(shoppers)
    return [
        build_append_writer(
            assigned.selectExpr(KEY, "cluster AS segment", "distance"),
            folder,
            "assignments",
        )
    ]
