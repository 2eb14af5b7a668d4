"""Collect all chains' offers for a product into one row to avoid row fan-out in joins and shuffles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import CHAIN_NAME, EAN
from shelfwise.functions.money import MONEY_SUM_TYPE, round_money
from shelfwise.plans.ranking import numbered_small
from shelfwise.plans.scratch import Staged, stage

CHAIN_NO = "chain_no"


@dataclass(frozen=True)
class OfferLists:
    """``chains`` maps chain names to ``chain_no``. ``products`` holds arrays per barcode, with one element per offer."""

    chains: Staged
    products: Staged

    def per_chain(self, df: DataFrame, *array_cols: str) -> DataFrame:
        """Explode ``chain_no`` and the parallel ``array_cols`` into one row per chain, and join the chain name."""
        zip_cols = [CHAIN_NO, *array_cols]
        other_cols = [name for name in df.columns if name not in zip_cols]
        return df.select(
            *other_cols, F.inline(F.arrays_zip(*zip_cols)).alias(*zip_cols)
        ).join(self.chains.for_join(), CHAIN_NO)


def number_chains(df: DataFrame) -> Staged:
    """Assign a ``chain_no`` to each distinct chain name, including null."""
    return stage(
        numbered_small(df.select(CHAIN_NAME).distinct(), [], [CHAIN_NAME]).toDF(
            CHAIN_NAME, CHAIN_NO
        )
    )


def list_offers(offers: DataFrame, chains: Staged) -> OfferLists:
    """Group offers (one per chain and barcode) by barcode, collecting each remaining column into an array."""
    array_cols = [
        CHAIN_NO,
        *[name for name in offers.columns if name not in (CHAIN_NAME, EAN)],
    ]
    with_chain_no = offers.join(
        chains.for_join().toDF("_name", CHAIN_NO),
        F.col(CHAIN_NAME).eqNullSafe(F.col("_name")),
    )
    grouped = with_chain_no.groupBy(EAN).agg(
        F.collect_list(F.struct(*array_cols)).alias("offers")
    )
    return OfferLists(
        chains, stage(grouped.select(EAN, *[f"offers.{name}" for name in array_cols]))
    )


def collect_prices(price_col: str) -> Column:
    """Aggregate items' offer lists into an array with one map per item, from ``chain_no`` to ``price_col``."""
    return F.collect_list(F.map_from_arrays(CHAIN_NO, price_col))


def totals_by_chain(prices: str) -> Column:
    """Sum ``collect_prices`` output into a map of rounded totals per chain. A chain missing any item yields null."""

    def sum_chain_prices(chain: Column, _: Column) -> Column:
        zero = F.lit(0).cast(MONEY_SUM_TYPE)
        return round_money(
            F.aggregate(
                prices, zero, lambda acc, item: (acc + item[chain]).cast(MONEY_SUM_TYPE)
            )
        )

    return F.transform_values(F.col(prices)[0], sum_chain_prices)
