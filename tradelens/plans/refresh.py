"""Keeping results up to date while crawls arrive, one delivery at a time.

A delivery is all adverts with one value of production_data. As that value is part of every row, equal
rows always come in the same delivery, so a delivery can be deduplicated, cleaned and tagged without
reading any other. What depends on all deliveries is put together from small or mergeable results:

- gaps are stored as gaps, and filled with the mean of all deliveries, from stored sums and counts,
  when a stage is read;
- each delivery stores its latest row per address, and the latest of these wins;
- price and score distributions are stored as quantile sketches, which merge;
- seller traits are stored as samples chosen by a hash of the seller, so the samples of two crawls
  hold the same sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import ANIMAL_LABELS, is_animal_label, quoted, seller_key, utc_time
from tradelens.operators.clean import dedup_rows, filter_in, impute_mean, numeric_columns, sanitize_columns
from tradelens.operators.deliveries import DeliveryStore, Keep, content_digest
from tradelens.operators.profile import pearson
from tradelens.operators.tagging import first_mentions
from tradelens.operators.versions import latest_per_key
from tradelens.plans.stages import renamed_listings, tag, term_dictionary
from tradelens.workspace import state_path

DELIVERY = "production_data"
PROBABILITIES = (0.25, 0.5, 0.75)
SKETCH_SIZE = 2048
STEPS = 1000
SAMPLED_SELLERS = 1024
TRAITS = ("adverts", "price", "animal")


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["url"], [utc_time(F.col("retrieved")), F.col("id")])


def add_crawl(store: DeliveryStore, name: str | None, rows: DataFrame, dictionary: DataFrame, basis: str = "") -> bool:
    """Bring all stored stages up to date with one crawl; False if it is there unchanged.

    Reads the rows of this crawl and the dictionary of species names only.
    """
    def build(rows: DataFrame, keep: Keep) -> None:
        ingested = keep("ingest_listings", rows)
        distinct = keep("distinct_listings", dedup_rows(ingested))
        keep("listing_current_state", _latest(distinct))
        cleaned = keep("clean_listings", filter_in(distinct, "label_product", ANIMAL_LABELS))
        tagged = keep("tag_listings", tag(cleaned, first_mentions(cleaned, "title", dictionary, "tag")))
        means = [f(F.when(~F.isnan(quoted(c).cast("double")), quoted(c).cast("double"))).alias(f"{f.__name__}_{c}")
                 for c in numeric_columns(distinct) for f in (F.sum, F.count)]
        sizes = distinct.agg(F.count(F.lit(1)).alias("n_distinct"), *means)
        keep("sizes", sizes.withColumns({DELIVERY: F.lit(name).cast("string"), "n_new": F.lit(ingested.count()), "n_cleaned": F.lit(cleaned.count()),
                                         "n_tagged": F.lit(tagged.where("gbif_common_name is not null").count())}))

    return store.add(name, sanitize_columns(rows), build, basis)


def read_stage(store: DeliveryStore, stage: str) -> DataFrame | None:
    """A stored stage over all crawls so far, as the job of the same name returns it for the whole table."""
    rows = store.read(stage)
    if rows is None or stage in ("ingest_listings", "distinct_listings"):
        return rows
    if stage == "listing_current_state":
        return _latest(rows)
    columns = numeric_columns(rows)
    means = store.read("sizes").agg(*[F.try_divide(F.sum(quoted(f"sum_{c}")), F.sum(quoted(f"count_{c}"))).alias(c) for c in columns])
    return impute_mean(rows, columns, means)


def crawl_sizes(store: DeliveryStore) -> DataFrame:
    """Sizes of all stages, and the mean price, after each crawl in the order of their names, unnamed rows last."""
    order = Window.orderBy(F.col(DELIVERY).asc_nulls_last())  # one row for each crawl
    sizes = store.read("sizes").withColumn("delivery_no", F.row_number().over(order))
    numbers = sizes.select("delivery_no", F.col(DELIVERY).alias("name"))
    urls = store.read("listing_current_state").select("url", DELIVERY)
    first = (urls.join(numbers, F.col(DELIVERY).eqNullSafe(F.col("name"))).groupBy("url").agg(F.min("delivery_no").alias("delivery_no"))
             .groupBy("delivery_no").agg(F.count(F.lit(1)).alias("n_urls")))
    so_far = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str):
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return sizes.join(first, "delivery_no", "left").select(
        F.col("delivery_no").cast("int").alias("delivery_no"), DELIVERY, F.col("n_new").cast("long").alias("n_new"),
        total("n_new").cast("long").alias("n_ingested"), total("n_distinct").cast("long").alias("n_distinct"),
        total("n_urls").cast("long").alias("n_current"), total("n_cleaned").cast("long").alias("n_cleaned"),
        total("n_tagged").cast("long").alias("n_tagged"),
        F.try_divide(F.sum("sum_price_usd").over(so_far), F.sum("count_price_usd").over(so_far)).alias("mean_price"))


def _deliver(spark: SparkSession, data_dir: str, store: DeliveryStore, add) -> DeliveryStore:
    """Hand every crawl of the adverts table to add(name, rows), in the order of their names."""
    rows = renamed_listings(spark, data_dir)
    names = [r[0] for r in rows.select(DELIVERY).distinct().orderBy(F.col(DELIVERY).asc_nulls_last()).collect()]
    for name in names:
        add(name, rows.where(F.col(DELIVERY).eqNullSafe(F.lit(name).cast("string"))))
    store.keep_only(names)
    return store


def crawl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in each crawl as it comes, keeping five stages current, and report their sizes after each."""
    dictionary = term_dictionary(spark, data_dir)
    basis = content_digest(dictionary)
    store = DeliveryStore(spark, state_path(spark, data_dir, "crawls"))
    _deliver(spark, data_dir, store, lambda name, rows: add_crawl(store, name, rows, dictionary, basis))
    return crawl_sizes(store)


def add_profile(store: DeliveryStore, name: str | None, rows: DataFrame) -> bool:
    """Store a quantile sketch of each double column of one crawl; NULL and NaN are left out."""
    def build(rows: DataFrame, keep: Keep) -> None:
        columns = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "double"]
        values = {c: F.when(~F.isnan(quoted(c)), quoted(c)) for c in columns}
        one = rows.agg(*[f(values[c]).alias(f"{kind}_{c}") for c in columns
                         for kind, f in (("n", F.count), ("sketch", lambda v: F.kll_sketch_agg_double(v, SKETCH_SIZE)))])
        keep("sketches", one.select(F.lit(name).cast("string").alias(DELIVERY), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), quoted(f"n_{c}").alias("n"), quoted(f"sketch_{c}").alias("sketch")) for c in columns]))))

    return store.add(name, rows, build)


def profile_drift(store: DeliveryStore, probabilities: tuple[float, ...] = PROBABILITIES) -> DataFrame:
    """Quantiles of each crawl next to those of all earlier ones, from the stored sketches alone."""
    order = Window.partitionBy("column_name").orderBy(F.col(DELIVERY).asc_nulls_last())
    now = store.read("sketches").withColumn("delivery_no", F.row_number().over(order))
    earlier = now.select(F.col("column_name").alias("column"), F.col("delivery_no").alias("number"), F.col("n").alias("n_then"),
                         F.col("sketch").alias("then"))
    merged = (now.select("column_name", "delivery_no").join(earlier, (F.col("column") == F.col("column_name")) & (F.col("number") < F.col("delivery_no")))
              .groupBy("column_name", "delivery_no").agg(F.sum("n_then").alias("n_before"), F.kll_merge_agg_double("then", SKETCH_SIZE).alias("before")))
    both = now.join(merged, ["column_name", "delivery_no"], "left").withColumn("n_before", F.coalesce("n_before", F.lit(0)))
    quantiles = F.array(*[F.struct(F.lit(p).alias("probability"),
                                   F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias("value"),
                                   F.when(F.col("n_before") > 0, F.kll_sketch_get_quantile_double("before", F.lit(p))).alias("value_before"))
                          for p in probabilities])
    # A sketch tells the rank of constants only, so the share of earlier values is read off a fine scale of quantiles.
    scale = F.kll_sketch_get_quantile_double("before", F.lit([(i + 0.5) / STEPS for i in range(STEPS)]))
    found = both.select("delivery_no", DELIVERY, "column_name", "n", "n_before", F.when(F.col("n_before") > 0, scale).alias("scale"), F.inline(quantiles))
    share = F.size(F.filter("scale", lambda q: q <= F.col("value"))) / STEPS
    return found.select(F.col("delivery_no").cast("int").alias("delivery_no"), DELIVERY, "column_name", "probability", "n", "n_before",
                        "value", "value_before", F.when(F.col("value").isNotNull() & F.col("scale").isNotNull(), share).alias("share_before"))


def batch_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each crawl by itself and compare it with all earlier ones."""
    store = DeliveryStore(spark, state_path(spark, data_dir, "crawl_profiles"))
    return profile_drift(_deliver(spark, data_dir, store, lambda name, rows: add_profile(store, name, rows)))


def add_seller_sample(store: DeliveryStore, name: str | None, rows: DataFrame, size: int = SAMPLED_SELLERS) -> bool:
    """Store the traits of the sellers of one crawl whose keys have the smallest hashes."""
    def build(rows: DataFrame, keep: Keep) -> None:
        price = F.col("price_usd")
        sellers = (rows.dropDuplicates(["id"]).withColumn("seller_key", seller_key(F.col("seller"))).where("seller_key is not null")
                   .groupBy("seller_key").agg(F.log(F.count(F.lit(1))).alias("adverts"),
                                              F.avg(F.when((price > 0) & (price < float("inf")), F.log(price))).alias("price"),
                                              (F.count_if(is_animal_label(F.col("label_product"))) / F.count(F.lit(1))).alias("animal")))
        keep("sellers", sellers.orderBy(F.xxhash64("seller_key"), "seller_key").limit(size).withColumn("batch", F.lit(name).cast("string")))

    return store.add(name, rows, build, str(size))


def trait_correlation(store: DeliveryStore) -> DataFrame:
    """Pearson's r of each pair of seller traits between each pair of crawls, over the sellers sampled in both."""
    sample = store.read("sellers")
    traits = sample.select("batch", "seller_key", F.inline(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]))
                           ).where("value is not null")
    left, right = (traits.select("seller_key", *[F.col(c).alias(f"{side}_{c}") for c in ("batch", "trait", "value")]) for side in ("left", "right"))
    keys = ["left_batch", "right_batch", "left_trait", "right_trait"]
    n, r = pearson(F.col("left_value"), F.col("right_value"))
    found = left.join(right, "seller_key").where("left_batch < right_batch").groupBy(*keys).agg(n.alias("n"), r.alias("pearson"))
    names = sorted(name for name in store.entries() if name is not None)
    pairs = [(a, b, s, t) for a in names for b in names if a < b for s in TRAITS for t in TRAITS]
    every = sample.sparkSession.createDataFrame(pairs, ", ".join(f"{k} string" for k in keys))
    return every.join(found, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n_sellers"), "pearson")


def seller_trait_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sellers' size, prices and animal share in one crawl go with those in another."""
    store = DeliveryStore(spark, state_path(spark, data_dir, "seller_samples"))
    return trait_correlation(_deliver(spark, data_dir, store, lambda name, rows: name is not None and add_seller_sample(store, name, rows)))
