"""Reports over the advert crawl: previews, projections, counts, quality and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import (
    PRODUCT_LABELS,
    is_animal_label,
    is_missing,
    quoted,
    utc_day,
    utc_time,
)
from tradelens.operators.clean import fill_missing, preview, select_numeric
from tradelens.operators.profile import count_by_key, distinct_counts, group_medians, profile_missing
from tradelens.plans.stages import (
    clean_listings,
    distinct_listings,
    listing_current_state,
    renamed_listings,
)
from tradelens.sources.files import read_with_schema
from tradelens.workspace import table_path


def listing_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any n renamed adverts, unchanged, for a look at the data."""
    return preview(renamed_listings(spark, data_dir), n)


# Schema asked of the crawl by listings_with_schema: a few clean names and one column
# (quantity) that the files do not hold.
REQUESTED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("seller_url", T.StringType()),
    T.StructField("ships_to", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])


def listings_with_schema(spark: SparkSession, data_dir: str,
                         schema: T.StructType = REQUESTED_SCHEMA) -> DataFrame:
    """The crawl read under a caller-given schema of clean names; absent columns are NULL."""
    return read_with_schema(spark, schema, table_path(data_dir, "listings"))


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The int and double columns of the renamed crawl, rows unchanged."""
    return select_numeric(renamed_listings(spark, data_dir))


# Defaults used by fill_defaults for gaps in these advert columns.
ADVERT_DEFAULTS = {"seller": "unknown", "category": "unknown", "country": "unknown",
                   "price_usd": -1.0, "score": 0.0}


def fill_defaults(spark: SparkSession, data_dir: str, defaults=None) -> DataFrame:
    """id and the defaulted columns, with NULL (and NaN in doubles) replaced."""
    defaults = defaults or ADVERT_DEFAULTS
    filled = fill_missing(renamed_listings(spark, data_dir), defaults)
    return filled.select("id", *[quoted(c) for c in defaults])


def listing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct urls, domains and locations (NULL one value) of cleaned adverts."""
    cleaned = clean_listings(spark, data_dir)
    url, dom, loc = distinct_counts(cleaned, ["url", "domain", "location"])
    return cleaned.agg(F.count(F.lit(1)).alias("n_rows"), url.alias("distinct_urls"),
                       dom.alias("distinct_domains"), loc.alias("distinct_locations"))


def titles_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL titles per exact seller value among cleaned adverts."""
    return count_by_key(clean_listings(spark, data_dir), "seller", "title", "n_titles")


def location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact location among cleaned adverts (the NULL group reports 0)."""
    return count_by_key(clean_listings(spark, data_dir), "location")


def country_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact country value among cleaned adverts (the NULL group reports 0)."""
    return count_by_key(clean_listings(spark, data_dir), "country")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the cleaned adverts."""
    return profile_missing(clean_listings(spark, data_dir))


# Count column for each fine label in domain_label_mix, in the labels' order.
LABEL_COLUMNS = {"a real animal": "n_real_animal", "an animal body part": "n_body_part",
                 "a toy": "n_toy", "a picture or print": "n_picture",
                 "not an animal product": "n_not_animal"}


def domain_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per marketplace, split by lower-cased fine label, one column each.

    Rows with the same id are copies, so dropping the copies once leaves plain counts.
    """
    rows = renamed_listings(spark, data_dir).select("domain", "id", "label_product").distinct()
    lab = F.lower("label_product")
    aggs = [F.count("id").alias("n_total")]
    for value, name in LABEL_COLUMNS.items():
        aggs.append(F.count_if(lab == value).alias(name))
    aggs.append(F.count_if(~F.coalesce(lab.isin(*PRODUCT_LABELS), F.lit(False))).alias("n_unlabelled"))
    return rows.groupBy("domain").agg(*aggs)


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC crawl day: distinct ids, urls first seen that day and animal-labelled ids."""
    rows = (renamed_listings(spark, data_dir)
            .select("id", "url", "label_product", utc_time(F.col("retrieved")).alias("ts"))
            .where(F.col("ts").isNotNull())
            .withColumn("day", utc_day("ts")))
    per_day = rows.groupBy("day").agg(
        F.count_distinct("id").alias("n_records"),
        F.count_distinct(F.when(is_animal_label(F.col("label_product")), F.col("id"))).alias("n_animal"))
    first_days = (rows.groupBy("url").agg(F.min("ts").alias("first_ts"))
                  .groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_new_urls")))
    return (per_day.join(first_days, "day", "left")
            .select("day", "n_records", F.coalesce("n_new_urls", F.lit(0)).cast("bigint").alias("n_new_urls"),
                    "n_animal"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketplace: rows, exact repeats, distinct urls and re-crawls of known urls."""
    all_rows = renamed_listings(spark, data_dir).groupBy("domain").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = (distinct_listings(spark, data_dir).groupBy("domain")
                .agg(F.count(F.lit(1)).alias("n_distinct"), F.count_distinct("url").alias("n_urls")))
    return (all_rows.join(distinct, "domain")
            .select("domain", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
                    "n_urls", (F.col("n_distinct") - F.col("n_urls")).alias("n_recrawls")))


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse label by fine label: rows, mean confidence and whether the two agree."""
    d = distinct_listings(spark, data_dir)
    sp = F.col("score_product")
    grouped = d.groupBy("label", "label_product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(~F.isnan(sp), sp)).alias("mean_score_product"))
    fine = F.lower("label_product")
    animal = fine.isin("a real animal", "an animal body part")
    other = fine.isin("a toy", "a picture or print", "not an animal product")
    consistent = F.coalesce(
        (animal & (F.col("label") == "animal product")) | (other & (F.col("label") == "not animal product")),
        F.lit(False))
    return grouped.withColumn("consistent", consistent)


def label_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the upstream classifier was of each fine label: rows per tenth of confidence.

    Over the crawl without exact copies: label_product lower-cased (NULL a group),
    score_band the lower edge of the tenth of score_product the row falls in (1.0 joins
    the top tenth; NULL for a NULL or NaN score), n_rows, and share, the band's part of
    the label's rows. Labels resting mostly on low bands are the ones worth a review sample.
    """
    sp = F.col("score_product")
    band = F.when(sp.isNotNull() & ~F.isnan(sp), F.least(F.floor(sp * 10), F.lit(9)) / 10.0)
    rows = distinct_listings(spark, data_dir).select(F.lower("label_product").alias("label_product"),
                                                    band.alias("score_band"))
    counts = rows.groupBy("label_product", "score_band").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label_product")))


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl batch and column: rows, missing cells and their share."""
    rows = renamed_listings(spark, data_dir)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.count_if(is_missing(rows, c)).alias("n_missing")) for c in rows.columns]
    per_batch = (rows.groupBy("production_data")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.array(*structs).alias("__cols")))
    return (per_batch.select("production_data", "n_rows", F.inline("__cols"))
            .select("production_data", "column_name", "n_rows", "n_missing",
                    (F.col("n_missing") / F.col("n_rows")).alias("share")))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, urls and animal rows per category and month, per category, and overall."""
    d = (distinct_listings(spark, data_dir)
         .select("category", "url", "label",
                 F.trunc(utc_day(utc_time(F.col("retrieved"))), "month").alias("month")))
    cube = d.rollup("category", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("url").alias("n_urls"),
        F.count_if(F.col("label") == "animal product").alias("n_animal"),
        F.grouping_id().alias("__level"))
    level = (F.when(F.col("__level") == 0, "category_month")
             .when(F.col("__level") == 1, "category").otherwise("all"))
    return cube.select(level.alias("level"), "category", "month", "n_rows", "n_urls", "n_animal")


# Checks of validate_listings, in the order reasons are reported.
VALID_LABELS = PRODUCT_LABELS
MAX_PRICE = 1_000_000.0


def validation_reasons(df: DataFrame):
    """Array of rule names a crawl row breaks, in rule order (empty when valid)."""
    ts_ok = utc_time(F.col("retrieved")).isNotNull() & F.col("retrieved").rlike(
        r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    title = F.col("title")
    no_title = title.isNull() | (F.trim(F.regexp_replace(title, r"(?U)\s", " ")) == "") | (title == "None")
    price = F.col("price_usd")
    bad_price = price.isNotNull() & (F.isnan(price) | (price < 0) | (price > MAX_PRICE))
    lat, lon = F.col("lat"), F.col("lon")
    bad_pos = ((lat.isNull() != lon.isNull())
               | F.coalesce(F.isnan(lat), F.lit(False)) | F.coalesce(F.isnan(lon), F.lit(False))
               | F.coalesce((lat < -90) | (lat > 90), F.lit(False))
               | F.coalesce((lon < -180) | (lon > 180), F.lit(False)))
    bad_label = F.col("label_product").isNotNull() & ~F.col("label_product").isin(*VALID_LABELS)
    checks = [("bad_retrieved", ~ts_ok), ("no_title", no_title), ("bad_price", bad_price),
              ("bad_position", bad_pos), ("bad_label", bad_label)]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renamed crawl with reasons and valid columns added."""
    rows = renamed_listings(spark, data_dir)
    return rows.withColumn("reasons", validation_reasons(rows)).withColumn(
        "valid", F.size("reasons") == 0)


def validate_listings(spark: SparkSession, data_dir: str, out: str | None = None,
                      mode: str = "reuse") -> DataFrame:
    """Check every crawl row; write accepted and quarantined rows; return (id, url, valid, reasons).

    Accepted rows go to out/accepted with all columns, rejected rows to out/quarantine with
    their reasons, and out/reason_counts holds rows per reason.
    """
    from tradelens.sources.files import materialize
    from tradelens.workspace import stage_path

    out = out or stage_path(spark, data_dir, "validated", "listings")
    checked = materialize(spark, f"{out}/checked", lambda: validated(spark, data_dir), mode)
    materialize(spark, f"{out}/accepted",
                lambda: checked.where("valid").drop("valid", "reasons"), mode)
    materialize(spark, f"{out}/quarantine", lambda: checked.where(~F.col("valid")).drop("valid"), mode)
    materialize(spark, f"{out}/reason_counts",
                lambda: checked.select(F.explode("reasons").alias("reason"))
                .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")), mode)
    return checked.select("id", "url", "valid", "reasons")


def price_outliers(spark: SparkSession, data_dir: str, min_rows: int = 5,
                   factor: float = 100.0) -> DataFrame:
    """Current adverts priced far from their category's median, or not positive."""
    cur = listing_current_state(spark, data_dir).select("url", "category", "price_usd")
    p = F.col("price_usd")
    medians = (group_medians(cur.where((p > 0) & ~F.isnan(p)), "category", "price_usd", "median_price", "__n")
               .where(F.col("__n") >= min_rows).drop("__n"))
    joined = cur.join(medians, cur["category"].eqNullSafe(medians["category"])).drop(medians["category"])
    m = F.col("median_price")
    flagged = joined.where(p.isNotNull() & ~F.isnan(p)
                           & ((p <= 0) | (p >= m * factor) | (p <= m / factor)))
    return flagged.select("url", "category", "price_usd", "median_price", (p / m).alias("ratio"))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current adverts per category and tenfold price band, with band share per category."""
    cur = listing_current_state(spark, data_dir).select("category", "price_usd")
    p = F.col("price_usd")
    finite = (p > 0) & ~F.isnan(p) & (p < F.lit(float("inf")))
    band = F.when(finite, F.floor(F.log10(p)).cast("int"))
    banded = cur.withColumn("band", band).withColumn("__p", F.when(finite, p))
    counts = banded.groupBy("category", "band").agg(
        F.count(F.lit(1)).alias("n_adverts"), F.min("__p").alias("min_price"),
        F.max("__p").alias("max_price"))
    w = Window.partitionBy("category")
    return counts.withColumn("share", F.col("n_adverts") / F.sum("n_adverts").over(w))


def ships_to_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current adverts, sellers and marketplaces per shipping destination code."""
    cur = listing_current_state(spark, data_dir).select("url", "seller", "domain", "ships_to")
    parts = F.array_distinct(F.filter(F.transform(F.split("ships_to", ","), lambda x: F.upper(F.trim(x))),
                                      lambda x: x != ""))
    dest = cur.where(F.col("ships_to").isNotNull()).select(
        "url", "seller", "domain", F.explode(parts).alias("destination"))
    return dest.groupBy("destination").agg(
        F.count_distinct("url").alias("n_adverts"), F.count_distinct("seller").alias("n_sellers"),
        F.count_distinct("domain").alias("n_domains"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current adverts per one-degree cell: adverts, animal products and sellers."""
    cur = listing_current_state(spark, data_dir).select("lat", "lon", "label", "seller")
    lat, lon = F.col("lat"), F.col("lon")
    placed = cur.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
                       & lat.between(-90, 90) & lon.between(-180, 180)
                       & ~((lat == 0.0) & (lon == 0.0)))
    return (placed.groupBy(F.floor(lat).cast("int").alias("lat_cell"),
                           F.floor(lon).cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_adverts"),
                 F.count_if(F.col("label") == "animal product").alias("n_animal"),
                 F.count_distinct("seller").alias("n_sellers")))
