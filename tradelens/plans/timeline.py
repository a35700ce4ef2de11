"""Time-ordered views of the crawl: versions of an address, days, weeks and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import seller_key, utc_day, utc_time
from tradelens.operators.versions import running_max_before, sessions
from tradelens.plans.stages import distinct_listings, renamed_listings
from tradelens.sources.files import read_parquet
from tradelens.workspace import state_path

SECONDS_PER_DAY = 86400


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed crawl, one row per id, with ts (UTC timestamp of retrieved; NULL if unreadable)."""
    return (renamed_listings(spark, data_dir).dropDuplicates(["id"])
            .withColumn("ts", utc_time(F.col("retrieved"))))


def repost_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive crawls of each address with their prices and the change between them."""
    rows = timed_rows(spark, data_dir).where(F.col("ts").isNotNull()).select("url", "id", "ts", "price_usd")
    w = Window.partitionBy("url").orderBy("ts", "id")
    paired = rows.select("url", F.lag("id").over(w).alias("from_id"), F.col("id").alias("to_id"),
                         F.lag("ts").over(w).alias("from_time"), F.col("ts").alias("to_time"),
                         F.lag("price_usd").over(w).alias("old_price"),
                         F.col("price_usd").alias("new_price"))
    return (paired.where(F.col("from_id").isNotNull())
            .withColumn("change", F.col("new_price") - F.col("old_price")))


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-crawl of an address, the columns changed since its previous crawl."""
    d = distinct_listings(spark, data_dir)
    compared = [c for c in d.columns if c not in ("id", "retrieved")]
    ts = utc_time(F.col("retrieved"))
    w = Window.partitionBy("url").orderBy(ts.asc_nulls_first(), F.col("id"))
    prev = d.select(*d.columns, *[F.lag(c).over(w).alias("__prev_" + c) for c in compared],
                    F.lag("id").over(w).alias("prev_id"))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__prev_" + c)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    return (prev.where(F.col("prev_id").isNotNull())
            .select("url", "id", "prev_id", changed.alias("changed"),
                    (F.col("price_usd") - F.col("__prev_price_usd")).alias("price_delta")))


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last crawl, crawls, days online and first and last price."""
    rows = timed_rows(spark, data_dir).where(F.col("ts").isNotNull())
    order = F.struct("ts", "id")
    return rows.groupBy("url").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_distinct("id").alias("n_crawls"),
        F.datediff(utc_day(F.max("ts")), utc_day(F.min("ts"))).alias("days_online"),
        F.min_by("price_usd", order).alias("first_price"),
        F.max_by("price_usd", order).alias("last_price"),
        F.min_by("domain", order).alias("first_domain"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_seconds: int = 3600,
                        buckets: int | None = None) -> DataFrame:
    """Rows retrieved more than late_seconds before some row with a smaller id."""
    rows = timed_rows(spark, data_dir).select("id", "ts", "domain")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_prior = running_max_before(rows, "id", "ts", "prior_max", buckets)
    lag = F.unix_timestamp("prior_max") - F.unix_timestamp("ts")
    return (with_prior.where(F.col("ts").isNotNull() & (lag > late_seconds))
            .select("id", F.col("ts").alias("retrieved_ts"), "domain", lag.cast("bigint").alias("lag_seconds")))


def domain_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each marketplace's rows per day, its share and rank that day and the change since the day before."""
    d = (distinct_listings(spark, data_dir)
         .select("domain", utc_day(utc_time(F.col("retrieved"))).alias("day"))
         .where(F.col("day").isNotNull()))
    counts = d.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("day")
    ranked = counts.select("day", "domain", "n_rows",
                           (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"),
                           F.rank().over(w.orderBy(F.desc("n_rows"))).cast("int").alias("rank"))
    prev = counts.select(F.date_add("day", 1).alias("day"), "domain", F.col("n_rows").alias("__prev"))
    return (ranked.join(prev, ["day", "domain"], "left")
            .withColumn("change", F.col("n_rows") - F.col("__prev")).drop("__prev"))


def marketplace_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses per marketplace and ISO week, new addresses and the weekly change."""
    rows = (renamed_listings(spark, data_dir)
            .select("domain", "url", utc_time(F.col("retrieved")).alias("ts"))
            .where(F.col("ts").isNotNull())
            .withColumn("week", F.trunc(utc_day("ts"), "week")))
    first_week = rows.groupBy("url").agg(F.trunc(utc_day(F.min("ts")), "week").alias("__first"))
    weekly = (rows.select("domain", "week", "url").distinct()
              .join(first_week, "url")
              .groupBy("domain", "week")
              .agg(F.count(F.lit(1)).alias("n_urls"),
                   F.count_if(F.col("__first") == F.col("week")).alias("n_new_urls")))
    prev = weekly.select("domain", F.date_add("week", 7).alias("week"), F.col("n_urls").alias("prev_urls"))
    return (weekly.join(prev, ["domain", "week"], "left")
            .withColumn("prev_urls", F.coalesce("prev_urls", F.lit(0)).cast("bigint"))
            .withColumn("change", F.col("n_urls") - F.col("prev_urls")))


def seller_weekly_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers (trimmed, lower-cased) whose first crawl falls in each Monday-based week."""
    rows = (renamed_listings(spark, data_dir)
            .select(seller_key(F.col("seller")).alias("k"), utc_time(F.col("retrieved")).alias("ts"))
            .where(F.col("k").isNotNull() & F.col("ts").isNotNull()))
    first = rows.groupBy("k").agg(F.min("ts").alias("first"))
    return (first.groupBy(F.trunc(utc_day("first"), "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_new_sellers")))


def seller_activity_sessions(spark: SparkSession, data_dir: str,
                             gap_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Each seller's crawled adverts split into sessions by gaps of more than a day."""
    rows = timed_rows(spark, data_dir).select("seller", "ts", "url")
    s = sessions(rows, "seller", "ts", gap_seconds, distinct_col="url")
    return s.select("seller", "session_start", "session_end", "n_rows",
                    F.col("n_distinct").alias("n_urls"))


def daily_partitioned_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write distinct crawl rows into one folder per UTC crawl day and count rows per day.

    Only the days present in the batch are replaced (dynamic partition overwrite), so
    rewriting a batch leaves other days alone and rerunning it changes nothing. Rows with
    NULL or unreadable retrieved go to the folder crawl_day=unknown. Rows are brought together by
    day before the write, in parts of Spark's advisory size, so a day has few files and a
    large day still has many writers.
    """
    out = out or state_path(spark, data_dir, "daily_archive")
    rows = distinct_listings(spark, data_dir)
    day = F.date_format(utc_day(utc_time(F.col("retrieved"))), "yyyy-MM-dd")
    (rows.withColumn("crawl_day", F.coalesce(day, F.lit("unknown"))).hint("rebalance", "crawl_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crawl_day").parquet(out))
    stored = read_parquet(spark, out)
    folder = F.col("crawl_day").cast("string")
    return (stored.groupBy(F.when(folder != "unknown", F.to_date(folder)).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
