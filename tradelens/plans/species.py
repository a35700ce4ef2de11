"""Species reports: what the cleaned adverts offer, by the species names in their titles.

The species of an advert is the first dictionary name found in its title (see
stages.title_tags), lower-cased. Titles are matched once per distinct title; every report
joins those tags back to the cleaned adverts, so re-crawls count again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import title_words, utc_day, utc_time
from tradelens.operators.combine import attach_lookup
from tradelens.operators.profile import QUANTILE_ACCURACY, group_medians
from tradelens.operators.tagging import attach_first_term, first_mentions
from tradelens.plans.stages import (
    build_catalogue,
    clean_listings,
    english_common_names,
    listing_current_state,
    source,
    tag_listings,
    tagged_species,
    term_dictionary,
    title_mentions,
    title_tags,
)


def species_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts that name a species, with species and ts (UTC retrieved) added."""
    return (tagged_species(spark, data_dir).where(F.col("species").isNotNull())
            .withColumn("ts", utc_time(F.col("retrieved"))))


def species_listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species term: tagged adverts, sellers, marketplaces and prices."""
    t = tag_listings(spark, data_dir).where(F.col("gbif_common_name").isNotNull())
    p = F.when(~F.isnan("price_usd"), F.col("price_usd"))
    return (t.withColumn("term", F.lower("gbif_common_name")).withColumn("__p", p)
            .groupBy("term").agg(
                F.count(F.lit(1)).alias("n_listings"), F.count_distinct("seller").alias("n_sellers"),
                F.count_distinct("domain").alias("n_domains"), F.avg("__p").alias("mean_price"),
                F.min("__p").alias("min_price"), F.max("__p").alias("max_price")))


# Sub-groups a large group is split into before the final top-k ranking.
TOP_K_SALT_BUCKETS = 64


def _top_k(counts: DataFrame, group: str, item: str, n_col: str, k: int) -> DataFrame:
    """Rank items within each group by count descending, ties by item; keep rank <= k.

    A group with very many items (a hot species has a seller list that grows with the
    crawl) is first cut into sub-groups by a hash of the item; each keeps its own k best,
    and only those candidates (at most k * TOP_K_SALT_BUCKETS per group) meet in the final
    ranking, so no task sorts a whole group. Every overall top-k row is top-k in its
    sub-group, so the result is exact.
    """
    order = [F.desc(n_col), F.asc(item)]
    salted = counts.withColumn("__salt", F.pmod(F.xxhash64(F.col(item)), F.lit(TOP_K_SALT_BUCKETS)))
    local = Window.partitionBy(group, "__salt").orderBy(*order)
    candidates = (salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
                  .drop("__salt", "__r"))
    w = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_species_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k species named most often in the cleaned adverts of each country."""
    rows = species_adverts(spark, data_dir).where(F.col("country").isNotNull())
    counts = rows.groupBy("country", F.col("species").alias("term")).agg(
        F.count(F.lit(1)).alias("n_listings"))
    return _top_k(counts, "country", "term", "n_listings", k).select("country", "rank", "term", "n_listings")


def top_sellers_per_species(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sellers with most adverts naming each species, with their share of it."""
    rows = species_adverts(spark, data_dir).where(F.col("seller").isNotNull())
    counts = rows.groupBy("species", "seller").agg(F.count(F.lit(1)).alias("n_adverts"))
    # Totals are a grouped sum (partial aggregation), joined only to the k kept rows.
    totals = counts.groupBy("species").agg(F.sum("n_adverts").alias("__total"))
    return (_top_k(counts, "species", "seller", "n_adverts", k).join(totals, "species")
            .select("species", "rank", "seller", "n_adverts", (F.col("n_adverts") / F.col("__total")).alias("share")))


def seller_species_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: adverts, tagged adverts, distinct species and the species offered most."""
    rows = tagged_species(spark, data_dir).where(F.col("seller").isNotNull())
    per_pair = rows.groupBy("seller", "species").agg(F.count(F.lit(1)).alias("n"))
    tagged = F.col("species").isNotNull()
    most = F.when(tagged, F.struct((-F.col("n")).alias("neg_n"), F.col("species").alias("s")))
    return per_pair.groupBy("seller").agg(
        F.sum("n").alias("n_adverts"),
        F.sum(F.when(tagged, F.col("n")).otherwise(0)).alias("n_tagged"),
        F.count("species").alias("n_species"),
        F.min(most)["s"].alias("top_species"))


def untagged_share_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketplace: cleaned adverts, untagged ones, ones without a real title, and the share."""
    rows = tagged_species(spark, data_dir)
    t = F.trim(F.col("title"))
    null_title = (F.col("title").isNull() | (F.col("title") == "")
                  | F.lower(F.regexp_replace(F.col("title"), r"(?U)^\s+|\s+$", "")).isin("none", "null"))
    return (rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_adverts"), F.count_if(F.col("tag").isNull()).alias("n_untagged"),
        F.count_if(null_title).alias("n_null_title"))
        .withColumn("untagged_share", F.col("n_untagged") / F.col("n_adverts")))


def species_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(species, gbif_id): lower-cased English names and the species keys carrying them."""
    return (english_common_names(spark, data_dir)
            .where(F.col("gbif_common_name").isNotNull())
            .select(F.lower("gbif_common_name").alias("species"), "gbif_id").distinct())


def tagged_species_without_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species named in cleaned adverts none of whose keys has a recorded use."""
    rows = species_adverts(spark, data_dir)
    per_species = rows.groupBy("species").agg(F.count(F.lit(1)).alias("n_adverts"),
                                              F.count_distinct("seller").alias("n_sellers"))
    keys = species_keys(spark, data_dir)
    used = source(spark, data_dir, "taxon_uses").where(F.col("gbif_id").isNotNull()).select("gbif_id").distinct()
    key_stats = (keys.join(used.withColumn("__used", F.lit(True)), "gbif_id", "left")
                 .groupBy("species").agg(F.count_distinct("gbif_id").alias("n_keys"),
                                         F.max(F.coalesce("__used", F.lit(False))).alias("__any_used")))
    return (per_species.join(key_stats, "species", "left")
            .where(~F.coalesce("__any_used", F.lit(False)))
            .select("species", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
                    "n_adverts", "n_sellers"))


def species_use_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded use: cleaned adverts naming a species with that use, species and sellers.

    An advert has one species, so adverts are counted per species and seller before the join
    with that species' uses, and the counts add up.
    """
    per_seller = species_adverts(spark, data_dir).groupBy("species", "seller").agg(F.count(F.lit(1)).alias("n"))
    uses = (build_catalogue(spark, data_dir).where(F.col("gbif_common_name").isNotNull())
            .select(F.lower("gbif_common_name").alias("species"), "main_category",
                    "standardized_use_type").distinct())
    matched = per_seller.join(uses, "species")
    return matched.groupBy("main_category", "standardized_use_type").agg(
        F.sum("n").alias("n_adverts"), F.count_distinct("species").alias("n_species"),
        F.count_distinct("seller").alias("n_sellers"))


def use_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts per country and recorded main use category of the species they name.

    Links where a trade happens to what the species is traded for. An advert counts once
    in each main category recorded for its species (a species with two categories counts
    in both); adverts whose species has no recorded category are left out. Adverts are
    first counted per (country, species, seller), so a hot country or seller shrinks to
    one row per species before the join with the catalogue's distinct categories.
    """
    rows = species_adverts(spark, data_dir).where(F.col("country").isNotNull())
    per_seller = rows.groupBy("country", "species", "seller").agg(F.count(F.lit(1)).alias("n"))
    uses = (build_catalogue(spark, data_dir)
            .where(F.col("gbif_common_name").isNotNull() & F.col("main_category").isNotNull())
            .select(F.lower("gbif_common_name").alias("species"), "main_category").distinct())
    matched = per_seller.join(uses, "species")
    return matched.groupBy("country", "main_category").agg(
        F.sum("n").alias("n_adverts"), F.count_distinct("species").alias("n_species"),
        F.count_distinct("seller").alias("n_sellers"))


RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species")


def taxon_rank_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts per taxon at every rank, through the species names in their titles.

    Adverts are counted per species name first; each name then adds its count once to every
    taxon that it leads to.
    """
    per_species = species_adverts(spark, data_dir).groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    taxonomy = source(spark, data_dir, "taxonomy").where(F.col("id_species").isNotNull())
    taxa = taxonomy.select(F.col("id_species").alias("gbif_id"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("rank"), F.col("id_" + r).alias("taxon_id"), F.col(f"`{r}`").alias("taxon_name"))
        for r in RANKS])).alias("t")).select("gbif_id", "t.*").where(F.col("taxon_id").isNotNull())
    key_taxa = species_keys(spark, data_dir).join(taxa, "gbif_id").select(
        "species", "rank", "taxon_id", "taxon_name").distinct()
    names = key_taxa.groupBy("rank", "taxon_id").agg(F.min("taxon_name").alias("taxon_name"))
    species_taxa = key_taxa.select("species", "rank", "taxon_id").distinct()
    counts = (per_species.join(species_taxa, "species").groupBy("rank", "taxon_id")
              .agg(F.sum("n").alias("n_adverts")))
    return counts.join(names, ["rank", "taxon_id"]).select("rank", "taxon_id", "taxon_name", "n_adverts")


def title_species_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every species name mentioned in each distinct cleaned title, with its position."""
    return title_mentions(spark, data_dir).select("title", F.inline("mentions"))


def tag_longest_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts tagged with the first species name, longest name winning a tie."""
    tags = title_tags(spark, data_dir, tie="longest")
    return attach_first_term(clean_listings(spark, data_dir).select("id", "title"), "title", tags, "tag", "gbif_common_name")


def _pairs(df: DataFrame, sets: str = "s") -> DataFrame:
    """One row per unordered pair (a < b) of the sorted, distinct array column named sets.

    Pairs are generated by two streamed explodes (each element, then the elements after
    it), so no row ever holds more than one set: a title naming thousands of species
    yields its pairs one by one instead of as one quadratic array.
    """
    rest = [c for c in df.columns if c != sets]
    first = df.select(*rest, sets, F.posexplode(sets).alias("i", "a"))
    return first.select(*rest, "a", F.explode(F.slice(sets, F.col("i") + 2, F.size(sets))).alias("b"))


# Pairs that a task gathers before it adds them up.
PAIRS_AT_ONCE = 4_000_000


def _groups_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, n): in how many groups each pair of names stands together, from rows (group, s) in the order of their groups.

    A pair in several sets of a group counts once. Names are numbered, so a pair is one number, and
    memory is bounded by the number of different pairs.
    """
    numbers: dict[str, int] = {}
    places = lru_cache(16)(lambda size: np.triu_indices(size, 1))
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    ready: list[np.ndarray] = []
    current: list[np.ndarray] = []
    group, n_ready, n_current = None, 0, 0

    def add_up() -> None:
        nonlocal pairs, counts, n_ready
        found, times = np.unique(np.concatenate([pairs[:0], *ready]), return_counts=True)
        merged, at = np.unique(np.concatenate([pairs, found]), return_inverse=True)
        sums = np.zeros(len(merged), np.int64)
        np.add.at(sums, at, np.concatenate([counts, times]))
        pairs, counts, n_ready = merged, sums, 0
        ready.clear()

    def end_group() -> None:
        nonlocal n_current, n_ready
        if current:
            ready.append(current[0] if len(current) == 1 else np.unique(np.concatenate(current)))
            n_ready += len(ready[-1])
            current.clear()
            n_current = 0
            if n_ready > PAIRS_AT_ONCE:
                add_up()

    for batch in batches:
        sets = batch.column("s")
        known = sets.flatten().dictionary_encode()
        ids = np.array([numbers.setdefault(name, len(numbers)) for name in known.dictionary.to_pylist()], np.int64)[known.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(sets).to_numpy())
        for key, start, end in zip(batch.column("group").to_pylist(), [0, *ends[:-1]], ends):
            if key != group:
                end_group()
                group = key
            first, second = places(int(end - start))
            members = ids[start:end]
            current.append(members[first] << 32 | members[second])
            n_current += len(first)
            if n_current > PAIRS_AT_ONCE and len(current) > 1:
                current[:] = [np.unique(np.concatenate(current))]
                n_current = 0
    end_group()
    add_up()
    names = pa.array(list(numbers), pa.string())
    for i in range(0, len(pairs), 100_000):
        part = pairs[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(part >> 32)), names.take(pa.array(part & 0xFFFFFFFF)),
                                          pa.array(counts[i:i + 100_000])], ["a", "b", "n"])


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of species named together in one title: adverts, titles and sellers.

    A long title can name hundreds of species, so pairs are never formed next to the
    title text, nor moved one by one: each task adds up its own pairs, and only the sums, at
    most one for each pair of names and task, are shuffled. For the seller counts all titles of a
    seller come to one task, where a pair in several of them counts once.
    """
    tasks = 3 * spark.sparkContext.defaultParallelism
    key = F.md5("title")
    names = F.array_sort(F.array_distinct(F.transform("mentions", lambda m: F.lower(m["matched"]))))
    sets = title_mentions(spark, data_dir).select(key.alias("tk"), names.alias("s")).where(F.size("s") >= 2)
    posted = (clean_listings(spark, data_dir).where(F.col("title").isNotNull()).groupBy(key.alias("tk"), "seller")
              .agg(F.count(F.lit(1)).alias("n")))
    per_title = posted.groupBy("tk").agg(F.sum("n").alias("n"))
    counts = (_pairs(sets.join(per_title, "tk").select("n", "s").repartition(tasks))
              .groupBy(F.col("a").alias("species_a"), F.col("b").alias("species_b"))
              .agg(F.sum("n").alias("n_adverts"), F.count(F.lit(1)).alias("n_titles")))
    seller_sets = (posted.where(F.col("seller").isNotNull()).join(sets, "tk").select(F.col("seller").alias("group"), "s")
                   .repartition(tasks, "group").sortWithinPartitions("group"))
    sellers = (seller_sets.mapInArrow(_groups_per_pair, "a string, b string, n bigint")
               .groupBy(F.col("a").alias("species_a"), F.col("b").alias("species_b")).agg(F.sum("n").alias("n_sellers")))
    return (counts.join(sellers, ["species_a", "species_b"], "left")
            .select("species_a", "species_b", "n_adverts", "n_titles",
                    F.coalesce("n_sellers", F.lit(0)).cast("bigint").alias("n_sellers")))


def rolling_species_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Adverts per species and day, and over that day and the days - 1 before it."""
    rows = species_adverts(spark, data_dir).where(F.col("ts").isNotNull())
    daily = rows.groupBy("species", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    w = (Window.partitionBy("species").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("n_7d", F.sum("n_day").over(w))


def species_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: first and last crawl naming it, where it first appeared, and active days."""
    rows = species_adverts(spark, data_dir).where(F.col("ts").isNotNull())
    first = F.struct("ts", "id")
    return rows.groupBy("species").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.min_by("domain", first).alias("first_domain"), F.min_by("url", first).alias("first_url"),
        F.count_distinct(utc_day("ts")).alias("n_days"))


def species_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per species (positive prices)."""
    rows = species_adverts(spark, data_dir)
    p = F.col("price_usd")
    priced = rows.where((p > 0) & ~F.isnan(p))
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (priced.groupBy("species").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
            .select("species", "n_prices", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90")))


def title_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of current titles: occurrences, adverts using them, and untagged adverts among them."""
    cur = listing_current_state(spark, data_dir).select("url", "title")
    tags = first_mentions(cur, "title", term_dictionary(spark, data_dir), "tag")
    tagged = attach_first_term(cur, "title", tags, "tag", "tag")
    words = tagged.select("url", F.col("tag").isNull().alias("untagged"),
                          F.explode(title_words(F.col("title"))).alias("word"))
    per_url = words.groupBy("word", "url", "untagged").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("word").agg(
        F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_adverts"),
        F.count_if("untagged").alias("n_untagged"))


def new_species_per_domain_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species names offered on a marketplace for the first time, by the week they appeared.

    A species appears on a marketplace with its earliest cleaned advert there (ties by
    crawl id); week is the Monday (UTC) starting the week of that crawl. The batch
    counterpart of the first-sighting stream, per marketplace instead of overall. One
    grouped minimum per (marketplace, species) with partial aggregation, so a hot
    marketplace spreads over its many species.
    """
    rows = species_adverts(spark, data_dir).where(F.col("ts").isNotNull() & F.col("domain").isNotNull())
    first = F.struct("ts", "id")
    firsts = rows.groupBy("domain", "species").agg(
        F.min("ts").alias("first_seen"), F.min_by("url", first).alias("first_url"),
        F.min_by("seller", first).alias("first_seller"))
    return firsts.select(F.trunc(utc_day("first_seen"), "week").alias("week"), "domain", "species",
                         "first_seen", "first_url", "first_seller")


def species_monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices of each species per crawl month, to watch one species' price move.

    Positive, finite prices of cleaned adverts naming the species, re-crawls included,
    across all marketplaces. month is the first day (UTC) of the crawl month. median is
    exact (mean of the two middle prices for an even count); prev_median is the species'
    median in the month before, NULL when it had no prices then, and median_change the
    ratio median / prev_median.
    """
    p = F.col("price_usd")
    rows = (species_adverts(spark, data_dir)
            .where(F.col("ts").isNotNull() & (p > 0) & ~F.isnan(p) & (p < F.lit(float("inf"))))
            .select("species", F.trunc(utc_day("ts"), "month").alias("month"), "price_usd", "seller"))
    stats = rows.groupBy("species", "month").agg(
        F.count(F.lit(1)).alias("n_prices"), F.count_distinct("seller").alias("n_sellers"),
        F.avg("price_usd").alias("mean_price"), F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"))
    medians = group_medians(rows, ["species", "month"], "price_usd", "median_price")
    monthly = stats.join(medians, ["species", "month"])
    w = Window.partitionBy("species").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("median_price").over(w))
    return (monthly.withColumn("prev_median", prev)
            .withColumn("median_change", F.col("median_price") / F.col("prev_median"))
            .select("species", "month", "n_prices", "n_sellers", "mean_price", "median_price",
                    "min_price", "max_price", "prev_median", "median_change"))


def species_price_by_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices of each species per marketplace, to see where a species is sold cheaply.

    Positive, finite prices of cleaned adverts naming the species, re-crawls included.
    median is exact; price_index is the marketplace's median over the species' median
    across all marketplaces, so values below 1 mark the cheaper marketplaces.
    """
    p = F.col("price_usd")
    rows = (species_adverts(spark, data_dir)
            .where(F.col("domain").isNotNull() & (p > 0) & ~F.isnan(p) & (p < F.lit(float("inf"))))
            .select("species", "domain", "price_usd", "seller"))
    stats = rows.groupBy("species", "domain").agg(
        F.count(F.lit(1)).alias("n_prices"), F.count_distinct("seller").alias("n_sellers"),
        F.avg("price_usd").alias("mean_price"))
    per_domain = group_medians(rows, ["species", "domain"], "price_usd", "median_price")
    overall = group_medians(rows, "species", "price_usd", "species_median")
    return (stats.join(per_domain, ["species", "domain"]).join(overall, "species")
            .withColumn("price_index", F.col("median_price") / F.col("species_median"))
            .select("species", "domain", "n_prices", "n_sellers", "mean_price", "median_price",
                    "species_median", "price_index"))


def species_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated the supply of each species is among its sellers.

    Over cleaned adverts naming the species with a non-NULL seller handle (re-crawls
    count again): n_adverts, n_sellers, top_share (the largest single seller's share) and
    hhi, the Herfindahl-Hirschman index, the sum of squared seller shares, from 1/n_sellers
    (even supply) to 1 (one seller). A species supplied by one dominant trader stands out.
    Adverts are counted per (species, seller) first, so a hot seller is one row per species.
    """
    rows = species_adverts(spark, data_dir).where(F.col("seller").isNotNull())
    per_seller = rows.groupBy("species", "seller").agg(F.count(F.lit(1)).alias("n"))
    agg = per_seller.groupBy("species").agg(
        F.sum("n").alias("n_adverts"), F.count(F.lit(1)).alias("n_sellers"),
        F.max("n").alias("__top"), F.sum(F.col("n") * F.col("n")).alias("__sq"))
    return agg.select("species", "n_adverts", "n_sellers",
                      (F.col("__top") / F.col("n_adverts")).alias("top_share"),
                      (F.col("__sq") / (F.col("n_adverts") * F.col("n_adverts"))).alias("hhi"))


def _taxa(taxonomy: DataFrame) -> DataFrame:
    """(gbif_id, level, taxon_id, taxon_name): the taxa of each row, from kingdom (level 0) to species."""
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.col(f"id_{rank}").alias("taxon_id"), F.col(f"`{rank}`").alias("taxon_name"))
                       for i, rank in enumerate(RANKS)])
    return taxonomy.select(F.col("id_species").alias("gbif_id"), F.inline(levels)).where("taxon_id is not null")


def taxon_members(taxonomy: DataFrame) -> DataFrame:
    """(gbif_id, level, taxon_id): the taxa that each species belongs to by any row of taxonomy."""
    return _taxa(taxonomy).where("gbif_id is not null").select("gbif_id", "level", "taxon_id").distinct()


def candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(species_name, gbif_id): the species in taxonomy that each lower-cased English name may mean."""
    known = source(spark, data_dir, "taxonomy").select(F.col("id_species").alias("gbif_id")).distinct()
    return (english_common_names(spark, data_dir).select(F.lower("gbif_common_name").alias("species_name"), "gbif_id").distinct()
            .where("species_name is not null").join(known, "gbif_id", "left_semi").select("species_name", "gbif_id"))


def lowest_shared_taxa(names: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(species_name, n_candidates, taxon_rank, taxon_id, taxon_name) for names of one or more species.

    names has distinct rows (species_name, gbif_id). The taxon is the lowest one that all species of a
    name belong to, by any row of taxonomy; at one rank, the smallest key wins. Without a shared taxon
    it is NULL.
    """
    sizes = names.groupBy("species_name").agg(F.count(F.lit(1)).alias("n_candidates"))
    shared = (names.join(taxon_members(taxonomy), "gbif_id").groupBy("species_name", "level", "taxon_id").agg(F.count(F.lit(1)).alias("n_candidates"))
              .join(sizes, ["species_name", "n_candidates"]))
    lowest = shared.groupBy("species_name").agg(F.max_by(F.struct("level", "taxon_id"), F.struct("level", -F.col("taxon_id"))).alias("t"))
    labels = _taxa(taxonomy).groupBy("level", "taxon_id").agg(F.min("taxon_name").alias("taxon_name"))
    placed = lowest.select("species_name", "t.*").join(labels, ["level", "taxon_id"])
    return (sizes.join(placed, "species_name", "left")
            .select("species_name", "n_candidates", F.get(F.array(*map(F.lit, RANKS)), F.col("level")).alias("taxon_rank"), "taxon_id", "taxon_name"))


def advert_taxon_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxon of each advert that names a species: the species, or the lowest taxon shared by all species of that name."""
    adverts = tagged_species(spark, data_dir).where("species is not null").select("id", F.col("species").alias("species_name"))
    return (attach_lookup(adverts, lowest_shared_taxa(candidate_names(spark, data_dir), source(spark, data_dir, "taxonomy")), "species_name", "id")
            .select("id", "species_name", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"), "taxon_rank", "taxon_id", "taxon_name"))
