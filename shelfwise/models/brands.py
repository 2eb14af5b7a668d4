"""Infer brands from product descriptions when retailers do not provide them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import BRAND, DESCRIPTION, EAN
from shelfwise.functions.text import words
from shelfwise.operators.catalog import NO_BRAND
from shelfwise.operators.search import distinct_products
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import most_frequent
from shelfwise.plans.scratch import stage_lookup_table, stage

# Weight multiplier for words in the brand name, relative to words that only co-occur with the brand.
_NAME_WEIGHT = 4


def normalized_brand() -> Column:
    """Return the trimmed, uppercased brand, or null if it is missing."""
    brand = F.upper(F.trim(BRAND))
    return F.when(~brand.isin("", NO_BRAND), brand)


def known_brands(prices: DataFrame) -> DataFrame:
    """Return each barcode's most frequently reported brand as ``known_brand``, or null if it has none."""
    brand_counts = (
        where_not_null(prices, EAN)
        .groupBy(EAN, normalized_brand().alias("brand"))
        .agg(F.count("*").alias("n"))
    )
    return brand_counts.groupBy(EAN).agg(
        most_frequent(F.col("brand"), F.col("n")).alias("known_brand")
    )


def product_words(prices: DataFrame) -> DataFrame:
    """Return the distinct words in each barcode's descriptions."""
    descriptions = spread(distinct_products(prices))
    return descriptions.select(
        EAN, F.explode(words(F.col(DESCRIPTION))).alias("word")
    ).distinct()


def fit(vocabulary: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn each word's most likely brand and its weight from ``product_words`` and ``known_brands``.

    The weight is based on the squared share of products containing the word that have that brand, smoothed
    for rare words. The share is near 1 for a brand name and near 0 for a generic word like ``leche``.
    """
    labelled_words = vocabulary.join(where_not_null(labels, "known_brand"), EAN)
    counts = labelled_words.groupBy("word", "known_brand").agg(F.count("*").alias("n"))
    top_brands = counts.groupBy("word").agg(
        most_frequent(F.col("known_brand"), F.col("n")).alias("brand"),
        (F.max("n") / (F.sum("n") + 1)).alias("share"),
    )
    in_brand_name = F.array_contains(words(F.col("brand")), F.col("word"))
    # Use decimal weights so that scores do not depend on summation order.
    weight = (
        F.pow("share", 2) * F.when(in_brand_name, _NAME_WEIGHT).otherwise(1)
    ).cast("decimal(8,6)")
    return top_brands.select("word", "brand", weight.alias("weight"))


def predict_brands(vocabulary: DataFrame, model: DataFrame) -> DataFrame:
    """Return the highest-scoring brand as ``predicted_brand`` for each barcode with a word in the model."""
    scores = (
        vocabulary.join(stage_lookup_table(model), "word")
        .groupBy(EAN, "brand")
        .agg(F.sum("weight").alias("score"))
    )
    return scores.groupBy(EAN).agg(
        most_frequent(F.col("brand"), F.col("score")).alias("predicted_brand")
    )


def infer_brands_from_descriptions(prices: DataFrame) -> DataFrame:
    """Return each barcode's known and predicted brand. Barcodes ending in 0 or 5 are held out for evaluation."""
    labels = stage(
        known_brands(prices).withColumn(
            "held_out", F.right(F.col(EAN), F.lit(1)).isin("0", "5")
        )
    ).rows
    vocabulary = stage(product_words(prices)).rows
    return labels.join(
        predict_brands(vocabulary, fit(vocabulary, labels.filter("NOT held_out"))),
        EAN,
        "left",
    )
