"""Predict the probability that a listing's price changes by the next day.

Each retailer reprices on its own weekday, and a sudden price jump is often an error that is reverted
the next day. The model is a table of change rates by last price move, retailer and weekday. Each rate
is shrunk towards the next coarser rate to stabilize estimates for groups with few observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE, LIST_PRICE, LISTING_KEY, RETAILER_ID
from shelfwise.functions.money import ratio
from shelfwise.operators.history import (
    valid_daily_prices,
    date_range,
    listing_window,
    previous_day_price,
)
from shelfwise.plans.scratch import stage_lookup_table, stage

# Ordered from coarse to fine; each level of the hierarchy adds one feature.
FEATURES = ["last_move", RETAILER_ID, "weekday"]

# Number of examples at which a group's observed rate has the same weight as its prior (the coarser rate).
_PRIOR_SAMPLE_SIZE = 20

_JUMP_FACTOR = 3


def build_labelled_examples(history: DataFrame) -> DataFrame:
    """Build the ``changed`` label and lagged features for each listing and day with a valid previous-day price."""
    daily_prices = valid_daily_prices(history).withColumns(
        {
            "yesterday": previous_day_price(),
            "before": F.lag(LIST_PRICE, 2).over(listing_window()),
        }
    )
    price_ratio = ratio("yesterday", "before")
    last_move = (
        F.when(~price_ratio.between(1 / _JUMP_FACTOR, _JUMP_FACTOR), "jump")
        .when(price_ratio > 1, "rise")
        .when(price_ratio < 1, "fall")
        .otherwise("none")
    )
    return daily_prices.filter(F.isnotnull("yesterday")).select(
        *LISTING_KEY,
        FEED_DATE,
        (F.col(LIST_PRICE) != F.col("yesterday")).alias("changed"),
        last_move.alias("last_move"),
        F.weekday(FEED_DATE).alias("weekday"),
    )


def fit_change_rates(examples: DataFrame) -> DataFrame:
    """Estimate ``change_probability`` for each observed feature combination, using only ``is_training`` rows."""
    counts = examples.groupBy(*FEATURES).agg(
        F.count_if("is_training").alias("n"),
        F.count_if(F.col("is_training") & F.col("changed")).alias("n_changed"),
    )
    # There are at most 28 feature combinations per retailer, so these windows are small.
    global_window = Window.partitionBy()
    rate = (F.sum("n_changed").over(global_window) + 0.5) / (
        F.sum("n").over(global_window) + 1
    )
    for depth in range(1, len(FEATURES) + 1):
        level_window = Window.partitionBy(*FEATURES[:depth])
        rate = (F.sum("n_changed").over(level_window) + _PRIOR_SAMPLE_SIZE * rate) / (
            F.sum("n").over(level_window) + _PRIOR_SAMPLE_SIZE
        )
    return counts.select(*FEATURES, rate.alias("change_probability"))


def forecast_changes(history: DataFrame, test_days: int = 7) -> DataFrame:
    """Predict change probabilities for the last ``test_days`` days of the history, training on all earlier days."""
    is_training = F.col(FEED_DATE) <= F.date_sub(date_range(history)["last"], test_days)
    examples = stage(
        build_labelled_examples(history).withColumn("is_training", is_training)
    ).rows
    forecast = examples.filter("NOT is_training").join(
        stage_lookup_table(fit_change_rates(examples)), FEATURES
    )
    return forecast.select(*LISTING_KEY, FEED_DATE, "changed", "change_probability")
