"""Read input tables from a folder where each is stored as ``<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import EAN
from shelfwise.functions.ids import clean_ids, get_raw_id_variants
from shelfwise.sources.schemas import PRICES, RETAILERS, SCHEMAS, STORES


@dataclass(frozen=True)
class TableReader:
    """Reader for the input tables in one folder."""

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, without normalization."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def archives(self) -> DataFrame:
        """Read the downloaded archives, including their binary content."""
        return self.raw("feed_archives")

    def uploads(self) -> DataFrame:
        """Read the individual files uploaded by retailers, including their text content."""
        return self.raw("feed_files")

    def baskets(self) -> DataFrame:
        """Read the basket request log, with barcodes as submitted by shoppers."""
        return self.raw("baskets")

    def searches(self) -> DataFrame:
        """Read the product search log."""
        return self.raw("searches")

    def retailers(self) -> DataFrame:
        """Read retail banners and their chain names, with normalized IDs."""
        return clean_ids(self.raw(RETAILERS))

    def stores(self) -> DataFrame:
        """Read stores with normalized IDs."""
        return clean_ids(self.raw(STORES))

    def prices(self, eans: Sequence[str] | None = None) -> DataFrame:
        """Read prices with normalized IDs. Pass ``eans`` to push a barcode filter down to the scan."""
        return self._product_rows(PRICES, eans)

    def history(self, eans: Sequence[str] | None = None) -> DataFrame:
        """Read the daily price history with normalized IDs. See ``prices`` for ``eans``."""
        return self._product_rows("price_history", eans)

    def listing_history(self) -> DataFrame:
        """Read the weekly price history with descriptions and normalized IDs."""
        return clean_ids(self.raw("listing_history"))

    def _product_rows(self, name: str, eans: Sequence[str] | None) -> DataFrame:
        df = self.raw(name)
        return clean_ids(
            df
            if eans is None
            else df.filter(F.col(EAN).isin(*get_raw_id_variants(eans)))
        )
