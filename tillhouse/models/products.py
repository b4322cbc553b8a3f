"""Product models: category imputation and discount response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import or_unknown
from tillhouse.functions.money import or_zero, safe_divide
from tillhouse.functions.text import normalize_text, words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize
from tillhouse.transforms.sales import PRICING_COLUMNS

# Products whose id ends in one of these suffixes are held out of training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "5")
# Each category is smoothed as if it also had this many products drawn from the whole catalog.
SMOOTHING = 1.0


def fill_product_categories(spark: SparkSession, source: Location) -> DataFrame:
    """Predict a category for each uncategorized product, and for a 20% holdout of the categorized ones.

    The model is naive Bayes on name and brand tokens and the price band. It is kept as a table of counts that
    products are joined to, so neither the vocabulary nor the categories need to fit in one process.
    """
    products = Sources(spark, source).products(
        "name", "brand", "category", "selling_price"
    )
    products = products.withColumn("known_category", normalize_text("category"))
    needs_prediction = F.isnull("known_category") | F.right(
        "product_id", F.lit(1)
    ).isin(*HOLDOUT_ID_SUFFIXES)
    train_df = products.filter(~needs_prediction).withColumn(
        "guess", F.col("known_category")
    )
    predict_df = products.filter(needs_prediction)

    class_counts = materialize(
        train_df.groupBy("guess").agg(F.count("*").alias("size"))
    )
    feature_counts = materialize(
        _extract_product_features(train_df)
        .groupBy("clue", "guess")
        .agg(F.count("*").alias("with_clue"))
    )
    vocabulary = feature_counts.groupBy("clue").agg(
        F.sum("with_clue").alias("all_with_clue")
    )
    features = lookup_join(
        _extract_product_features(predict_df), vocabulary, "clue", "inner"
    )

    # All features unseen in a category contribute equally to its score, so only matches need a row.
    feature_prior = F.col("all_with_clue") / class_counts.agg(F.sum("size")).scalar()
    feature_weight = F.log1p(F.col("with_clue") / (feature_prior * SMOOTHING)).cast(
        "decimal(12,6)"
    )
    candidates = (
        features.join(feature_counts, "clue")
        .withColumn("support", feature_weight)
        .groupBy("product_id", "guess")
        .agg(F.sum("support").alias("support"))
        .join(
            features.groupBy("product_id").agg(F.count("*").alias("clues")),
            "product_id",
        )
    )
    neg_log_posterior = (
        F.col("clues") * F.log(F.col("size") + SMOOTHING)
        - F.log("size")
        - F.col("support")
    )
    best_category = F.min(F.struct(neg_log_posterior, "guess"))["guess"]
    predictions = (
        lookup_join(candidates, class_counts, "guess")
        .groupBy("product_id")
        .agg(best_category.alias("guess"))
    )
    most_common_category = class_counts.agg(
        F.min(F.struct(-F.col("size"), "guess"))["guess"]
    ).scalar()
    return predict_df.join(predictions, "product_id", "left").select(
        "product_id",
        "known_category",
        F.coalesce("guess", most_common_category).alias("predicted_category"),
    )


def discount_response(spark: SparkSession, source: Location) -> DataFrame:
    """Fit a least squares regression of line item quantity on discount rate per category, with its R-squared.

    The fit is null unless both the rate and the quantity vary within the category.
    """
    sources = Sources(spark, source)
    # Whole cents are exact as doubles, so equal rates stay equal.
    discount_rate = safe_divide(
        or_zero("discount") * 100, F.col("quantity") * F.col("unit_price") * 100
    )
    line_items = (
        sources.items("product_id", *PRICING_COLUMNS)
        .filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .withColumn("rate", discount_rate)
        .filter(F.col("rate").between(0, 1))
    )
    both_vary = (F.min("rate") < F.max("rate")) & (
        F.min("quantity") < F.max("quantity")
    )
    return (
        lookup_join(line_items, sources.products("category"), "product_id", "inner")
        .groupBy(or_unknown("category").alias("category"))
        .agg(
            F.count("*").alias("lines"),
            F.when(both_vary, F.regr_intercept("quantity", "rate")).alias("intercept"),
            F.when(both_vary, F.regr_slope("quantity", "rate")).alias("slope"),
            F.when(both_vary, F.regr_r2("quantity", "rate")).alias("r_squared"),
        )
    )


def _extract_product_features(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct feature (`clue`): a name or brand token, or the price band."""
    price_band = F.concat(
        F.lit("price "), F.floor(F.log2("selling_price")).cast("string")
    )
    features = F.array_append(words(F.concat_ws(" ", "name", "brand")), price_band)
    return products.withColumn(
        "clue", F.explode(F.array_distinct(F.array_compact(features)))
    )
