"""Price bands (prediction intervals) calibrated for both low- and high-priced diamonds."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    struct,
)

from loupe.errors import ModelError
from loupe.functions.sql import to_columns, literal
from loupe.ml.cross_products import cross_products, linear_by_group, ridge_weights
from loupe.operators.cleaning import mark_duplicates, nullify_non_finite
from loupe.operators.quantiles import quantiles
from loupe.operators.rules import Rule
from loupe.operators.sampling import kfold
from loupe.plans.diamonds import stones
from loupe.plans.diamonds.pricing import FOLDS
from loupe.plans.diamonds.stones import ATTRIBUTES, GRADE_COLUMNS, KEY, GradeOrders
from loupe.runtime import materialize, resolve_output_folder
from loupe.sources.sinks import set_aside, write_csv, write_table

PERCENTILES = {"low": 0.05, "middle": 0.5, "high": 0.95}
CARAT_RANGE_EXPR = "CASE WHEN carat < 0.5 THEN 'under 0.5' WHEN carat < 1 THEN '0.5 to under 1' ELSE '1 and over' END"
# Prices jump at these round carat weights.
_CARAT_THRESHOLDS = (0.5, 0.7, 1.0, 1.5, 2.0)
# Approximate length * width * depth per carat for a brilliant-cut diamond, in cubic millimetres.
_VOLUME_PER_CARAT = 163
_LOG_PRICE_LIMIT = math.log(2**63)


def diamond_price_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an out-of-fold 90% price band per diamond, and label its price as below, within or above the band.

    For each of three folds, a ridge regression on log price is fitted on the other two to predict the expected price.
    The band is that prediction times the percentiles of the actual-to-expected price ratio among training rows in the
    same carat range. Writes the quarantined rows, the bands, the diamonds priced outside their band, and the coverage
    and mean band width per carat range to the output folder.
    """
    folder = resolve_output_folder(spark, "diamond_price_bands", output_dir)
    orders = stones.load_grade_orders(spark, data_dir)
    listings = nullify_non_finite(stones.load_attributes(spark, data_dir))
    listings = materialize(mark_duplicates(listings, KEY, ATTRIBUTES))
    validation_rules = [
        *stones.CLEANING_RULES,
        *stones.build_modelling_rules(orders),
        Rule("duplicate", "is_duplicate"),
    ]
    folds_df = kfold(
        stones.add_features(set_aside(listings, validation_rules, folder), orders),
        KEY,
        FOLDS,
    )
    predictions = folds_df.withColumns(
        {
            "expected": _predict_fold_prices(folds_df, orders),
            "carat_range": F.expr(CARAT_RANGE_EXPR),
        }
    )
    predictions = materialize(
        predictions.select(KEY, "price", "fold", "carat_range", "expected")
    )

    position_expr = "CASE WHEN price < low THEN 'below' WHEN price > high THEN 'above' ELSE 'within' END AS position"
    bands = write_table(
        _add_price_bands(predictions).selectExpr("*", position_expr), f"{folder}/bands"
    )
    write_table(bands.filter("position != 'within'"), f"{folder}/outside_band")
    coverage_aggs = to_columns(
        "count(*) AS n",
        "avg(int(position = 'within')) AS coverage",
        "avg(high - low) AS mean_width",
    )
    write_csv(bands.groupBy("carat_range").agg(*coverage_aggs), f"{folder}/coverage")
    return bands.drop("carat_range")


def _predict_fold_prices(folds_df: DataFrame, orders: GradeOrders) -> Column:
    """Return an array of predicted prices, one per fold, each from a model fitted on the other folds' positive prices."""
    # A carat value far from what the volume implies is a misplaced decimal point, and would distort the whole fit.
    implied_carat = f"volume / {_VOLUME_PER_CARAT}"
    log_carat = f"ln(greatest(IF(carat BETWEEN {implied_carat} / 4 AND {implied_carat} * 4, carat, pow(x_mm / 6.5D, 3)), 0.01D))"
    log_carat = f"least({log_carat}, 3D)"
    proportions = ("(depth_pct - 62) / 10", "(table_pct - 57) / 10")
    terms = [
        *(f"pow({log_carat}, {power})" for power in range(4)),
        *(f"carat >= {threshold}D" for threshold in _CARAT_THRESHOLDS),
        *(
            expr
            for proportion in proportions
            for expr in (proportion, f"abs({proportion})")
        ),
        *(
            f"{grade} = {literal(level)}"
            for grade in GRADE_COLUMNS
            for level in orders[grade]
        ),
        *(f"{grade}_enc * {log_carat}" for grade in GRADE_COLUMNS),
    ]
    fold_grams = cross_products(
        folds_df.filter("price > 0"), [*terms, "ln(price)"], col("fold"), FOLDS
    )
    train_grams = (
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    )
    fold_weights = [
        (
            ridge_weights(gram, np.ones(len(terms) - 1))
            if gram[0, 0]
            else np.zeros(len(terms))
        )
        for gram in train_grams
    ]
    limit = lit(_LOG_PRICE_LIMIT)
    log_prices = (linear_by_group(terms, [weights], lit(0)) for weights in fold_weights)
    return array(
        *(exp(greatest(-limit, least(log_price, limit))) for log_price in log_prices)
    )


def _add_price_bands(predictions: DataFrame) -> DataFrame:
    """Add the price band columns. A carat range with no training rows falls back to the fold's overall percentiles."""
    ratios = (
        predictions.selectExpr("*", "posexplode(expected) AS (held_out, estimate)")
        .filter("held_out != fold")
        .selectExpr(
            "held_out", "explode(array(carat_range, 'all'))", "price / estimate"
        )
        .toDF("fold", "carat_range", "ratio")
    )
    # Small enough to broadcast: at most one row per fold and carat range.
    ratio_quantiles = materialize(
        quantiles(ratios, ["ratio"], PERCENTILES, ["fold", "carat_range"])
    )
    ratio_quantiles = ratio_quantiles.select(
        "fold", "carat_range", struct(*PERCENTILES).alias("own")
    )
    overall_quantiles = ratio_quantiles.filter("carat_range = 'all'").selectExpr(
        "fold", "own AS overall"
    )
    if 0 < overall_quantiles.count() < FOLDS:
        raise ModelError("Price bands need stones in at least two folds.")
    joined = predictions.join(
        broadcast(ratio_quantiles), ["fold", "carat_range"], "left"
    ).join(broadcast(overall_quantiles), "fold")
    band_exprs = (
        f"expected[fold] * coalesce(own, overall).{name} AS {name}"
        for name in PERCENTILES
    )
    return joined.selectExpr(KEY, "price", "fold", "carat_range", *band_exprs)
