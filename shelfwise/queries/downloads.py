"""Inspect downloaded archives without ingesting them."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import inspection
from shelfwise.queries import defaults
from shelfwise.sources.landing import read_landing_archives
from shelfwise.sources.tables import TableReader


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every downloaded archive opens, and count its entries."""
    return inspection.audit(TableReader(spark, data_dir).archives())


def folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ``archive_audit`` checks on a folder of downloads, including empty files."""
    return inspection.audit(read_landing_archives(spark, folder))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member of every bundle."""
    return inspection.manifest(TableReader(spark, data_dir).archives())


def member_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the retailer, store and price files among each bundle's members."""
    return inspection.resolve_role_members(TableReader(spark, data_dir).archives())


def weekday_feed_name(
    spark: SparkSession, data_dir: str, prefix: str = defaults.ARCHIVE_PREFIX
) -> DataFrame:
    """Flag archives whose file name does not match the weekday of their feed date."""
    return inspection.check_names(TableReader(spark, data_dir).archives(), prefix)


def repeated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that are byte-for-byte duplicates of an earlier download and therefore contain stale prices."""
    return inspection.find_duplicate_archives(TableReader(spark, data_dir).archives())


def preview_rows(spark: SparkSession, data_dir: str, n_records: int = 2) -> DataFrame:
    """Preview the first records of each bundle's price file with their source headers."""
    return inspection.preview(TableReader(spark, data_dir).archives(), n_records)


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column names and data types of every file in the feed."""
    return inspection.schema_profile(TableReader(spark, data_dir).archives())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that each retailer added or dropped since its previous delivery."""
    return inspection.schema_drift(TableReader(spark, data_dir).archives())
