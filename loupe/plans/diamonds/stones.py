"""Column definitions, cleaning rules and feature engineering shared by the diamond jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loupe.operators import rules
from loupe.operators.cleaning import clean
from loupe.operators.derive import add_log1p, add_product, add_ratios, ordinal_encode
from loupe.operators.rules import Rule
from loupe.sources.tables import load_code_lists, load_table

KEY = "stone_id"
GRADE_COLUMNS = ("cut", "color", "clarity")
SIZE_COLUMNS = ("x_mm", "y_mm", "z_mm")
ATTRIBUTES = ("carat", *GRADE_COLUMNS, "depth_pct", "table_pct", "price", *SIZE_COLUMNS)
NUMERIC_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in GRADE_COLUMNS)
PRICE_FEATURES = (
    "carat",
    "depth_pct",
    "table_pct",
    *SIZE_COLUMNS,
    "volume",
    "cut_enc",
    "color_enc",
    "clarity_enc",
)
SEGMENT_FEATURES = (
    "carat",
    "depth_pct",
    "table_pct",
    "cut_enc",
    "color_enc",
    "clarity_enc",
    "price_per_carat",
)

# Values outside these bounds are data-entry errors. Units are millimetres or percent of the diamond's width.
PHYSICAL_BOUNDS = {
    "y_mm": (None, 20),
    "z_mm": (None, 10),
    "depth_pct": (40, 80),
    "table_pct": (40, 80),
}
POSITIVE_SIZE_RULE = rules.positive("bad_size", SIZE_COLUMNS)
PHYSICAL_BOUNDS_RULE = rules.within_bounds("outliers", PHYSICAL_BOUNDS)
CLEANING_RULES = (POSITIVE_SIZE_RULE, PHYSICAL_BOUNDS_RULE)

# Maps each grade column to its allowed levels and their ordinal codes, from worst to best.
GradeOrders = Mapping[str, Mapping[str, int]]


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dealer listings."""
    return load_table(spark, data_dir, "diamonds")


def load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key and the ten attribute columns of the raw listings."""
    return load_listings(spark, data_dir).select(KEY, *ATTRIBUTES)


def load_grade_orders(spark: SparkSession, data_dir: str) -> GradeOrders:
    """Load the ordered levels of cut, color and clarity from the code lists."""
    code_lists = load_code_lists(spark, data_dir)
    return {grade: code_lists.orders(grade) for grade in GRADE_COLUMNS}


def build_modelling_rules(orders: GradeOrders, priced: bool = True) -> list[Rule]:
    """Build the extra validation rules for model input. A non-null price is required only if ``priced``."""
    return [
        rules.combine_rules(
            "unlisted_grade",
            (
                rules.one_of(grade, orders[grade], nullable=True)
                for grade in GRADE_COLUMNS
            ),
        ),
        rules.not_null(
            "missing_attribute",
            [name for name in ATTRIBUTES if priced or name != "price"],
        ),
        rules.positive("bad_carat", ["carat"]),
    ]


def add_features(stones: DataFrame, orders: GradeOrders) -> DataFrame:
    """Add ``volume``, ``price_per_carat``, ``log_price`` and the three ordinal grade codes."""
    derived = add_ratios(
        add_product(stones, "volume", SIZE_COLUMNS),
        {"price_per_carat": ("price", "carat")},
    )
    return ordinal_encode(add_log1p(derived, ["price"]), orders, strict=False)


def load_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated listings that pass the cleaning and modelling rules, with features added."""
    orders = load_grade_orders(spark, data_dir)
    cleaned = clean(
        load_attributes(spark, data_dir),
        KEY,
        [*CLEANING_RULES, *build_modelling_rules(orders)],
    )
    return add_features(cleaned, orders)
