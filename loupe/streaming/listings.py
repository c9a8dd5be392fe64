"""Streaming jobs for incoming diamond listings.

None of them uses a watermark: late rows must still count towards their listing date, and duplicates must be
detected however late they arrive. State is one small row per day or per distinct stone, partitioned by key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loupe.functions.sql import to_columns
from loupe.ml import load_model, model_exists, save_model
from loupe.operators import rules
from loupe.operators.cleaning import deduplicate_with_counts, nullify_non_finite
from loupe.plans.diamonds import stones
from loupe.plans.diamonds.pricing import CANDIDATES, fit_price_model
from loupe.plans.diamonds.stones import ATTRIBUTES, CLEANING_RULES, KEY, GradeOrders
from loupe.runtime import resolve_output_folder
from loupe.sources.upserts import UpsertTable
from loupe.streaming.replay import (
    build_append_writer,
    build_foreach_batch_writer,
    replay,
)

_ATTRIBUTE_SCHEMA = """carat double, cut string, color string, clarity string, depth_pct double, table_pct double,
                       price bigint, x_mm double, y_mm double, z_mm double"""
LISTING_SCHEMA = f"stone_id bigint, listed_at timestamp_ntz, {_ATTRIBUTE_SCHEMA}"


def stream_diamond_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the listings as a stream that maintains a cleaned, deduplicated stone table."""
    folder = resolve_output_folder(spark, "stream_diamond_clean", output_dir)
    replay(
        stones.load_listings(spark, data_dir),
        LISTING_SCHEMA,
        folder,
        partial(keep_stones_clean, folder=folder),
    )
    return get_stone_table(spark, folder).read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the listings as a stream that counts incomplete and physically impossible listings per day."""
    folder = resolve_output_folder(spark, "stream_daily_quality", output_dir)
    replay(
        stones.load_listings(spark, data_dir),
        LISTING_SCHEMA,
        folder,
        partial(monitor_quality, folder=folder),
    )
    return get_quality_table(spark, folder).read()


def stream_price_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a boosted price model if none exists, then replay the listings as a stream and score them."""
    folder = resolve_output_folder(spark, "stream_price_estimates", output_dir)
    model_path = f"{folder}/model"
    if not model_exists(spark, model_path):
        save_model(
            spark,
            fit_price_model(
                stones.load_stones(spark, data_dir), CANDIDATES["boosting"]
            ),
            model_path,
        )
    orders = stones.load_grade_orders(spark, data_dir)
    flow = partial(estimate_prices, model_path=model_path, orders=orders, folder=folder)
    replay(stones.load_listings(spark, data_dir), LISTING_SCHEMA, folder, flow)
    return spark.read.parquet(f"{folder}/estimates")


def keep_stones_clean(listings: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Upsert valid listings into :func:`get_stone_table`, and quarantine the rest with their first violated rule."""
    attributes = nullify_non_finite(listings.select(KEY, *ATTRIBUTES))
    flagged = attributes.withColumn(
        "broken_rule", rules.first_violation(CLEANING_RULES)
    )
    deduplicated = deduplicate_with_counts(
        flagged.filter("broken_rule IS NULL").drop("broken_rule"), KEY
    )
    return [
        build_foreach_batch_writer(
            deduplicated,
            folder,
            "stones",
            get_stone_table(listings.sparkSession, folder).upsert,
        ),
        build_append_writer(
            flagged.filter("broken_rule IS NOT NULL"), folder, "quarantine"
        ),
    ]


def monitor_quality(listings: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Upsert daily counts into :func:`get_quality_table`. A late listing updates the counts for its listing date."""
    aggregates = to_columns(
        "count(*) AS listings",
        f"count_if({rules.not_null('incomplete', ATTRIBUTES).violation}) AS incomplete",
        f"count_if({stones.POSITIVE_SIZE_RULE.violation}) AS bad_size",
        f"count_if({stones.PHYSICAL_BOUNDS_RULE.violation}) AS out_of_bounds",
    )
    dated_listings = nullify_non_finite(listings).filter("listed_at IS NOT NULL")
    daily_counts = dated_listings.groupBy(expr("date(listed_at) AS listed_on")).agg(
        *aggregates
    )
    return [
        build_foreach_batch_writer(
            daily_counts,
            folder,
            "daily_quality",
            get_quality_table(listings.sparkSession, folder).upsert,
        )
    ]


def estimate_prices(
    listings: DataFrame, model_path: str, orders: GradeOrders, folder: str
) -> list[DataStreamWriter]:
    """Score listings with a saved model and append them to ``estimates``. Unscorable listings get a NULL price."""
    model = load_model(listings.sparkSession, model_path)
    unscorable = rules.combine_rules(
        "unscorable",
        [*CLEANING_RULES, *stones.build_modelling_rules(orders, priced=False)],
    ).broken
    scored = model.transform(stones.add_features(nullify_non_finite(listings), orders))
    flagged = scored.selectExpr("*", f"NOT {unscorable} AS scorable")
    estimates = flagged.selectExpr(
        KEY, "scorable", "IF(scorable, prediction, NULL) AS estimated_price"
    )
    return [build_append_writer(estimates, folder, "estimates")]


def get_stone_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of distinct valid stones, each with its lowest id and number of ``copies``."""
    schema = StructType.fromDDL(f"stone_id bigint, copies bigint, {_ATTRIBUTE_SCHEMA}")
    return UpsertTable(spark, f"{folder}/stones", ATTRIBUTES, schema, compact_every=20)


def get_quality_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of data quality counts per listing date."""
    schema = StructType.fromDDL(
        "listed_on date, listings bigint, incomplete bigint, bad_size bigint, out_of_bounds bigint"
    )
    return UpsertTable(
        spark, f"{folder}/daily_quality", ["listed_on"], schema, compact_every=20
    )
