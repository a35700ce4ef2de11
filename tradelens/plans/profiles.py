"""Profiles of the source tables: counts, summary statistics, quartiles and correlation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.clean import numeric_columns
from tradelens.operators.profile import (
    approx_quantiles,
    correlation_matrix as pairwise_correlation,
    cross_correlation as keyed_correlation,
    mean_profile,
    profile_counts,
    profile_summary,
)
from tradelens.plans.stages import distinct_listings, english_common_names, renamed_listings, source, tag_listings

SOURCE_TABLES = ("listings", "taxonomy", "common_names", "taxon_uses", "taxa_names")


def column_profile_counts(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Type and non-NULL count of every column of every source table, as stored."""
    parts = [profile_counts(source(spark, data_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric and text column of the renamed crawl."""
    return profile_summary(renamed_listings(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the int and double columns of the renamed crawl."""
    return approx_quantiles(renamed_listings(spark, data_dir))


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the crawl and of the name-match report, side by side."""
    left = profile_summary(renamed_listings(spark, data_dir)).withColumn("table_name", F.lit("listings"))
    right = profile_summary(source(spark, data_dir, "taxa_names")).withColumn("table_name", F.lit("taxa_names"))
    both = left.unionByName(right)
    return both.select("table_name", *[c for c in both.columns if c != "table_name"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each pair of int and double columns, within the crawl and the match report."""
    return pairwise_correlation(renamed_listings(spark, data_dir), table_name="listings").unionByName(
        pairwise_correlation(source(spark, data_dir, "taxa_names"), table_name="taxa_names"))


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate match measures per species key with its tagged advert count and mean price."""
    names = (english_common_names(spark, data_dir).where(F.col("gbif_common_name").isNotNull())
             .select("gbif_id", F.lower("gbif_common_name").alias("species")).distinct())
    tagged = (tag_listings(spark, data_dir).where(F.col("gbif_common_name").isNotNull())
              .select(F.lower("gbif_common_name").alias("species"), "price_usd"))
    p = F.col("price_usd")
    right = (tagged.join(names, "species").groupBy("gbif_id")
             .agg(F.count(F.lit(1)).cast("double").alias("n_listings"),
                  F.avg(F.when(~F.isnan(p), p)).alias("mean_price")))
    left = source(spark, data_dir, "taxa_names").where(F.col("gbif_id").isNotNull())
    return keyed_correlation(left, right, "gbif_id", numeric_columns(left), ["n_listings", "mean_price"])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table means of the int and double columns of the deduplicated crawl."""
    return mean_profile(distinct_listings(spark, data_dir))
