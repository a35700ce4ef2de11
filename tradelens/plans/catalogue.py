"""Reports and maintenance jobs over the taxonomy, common names and recorded uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import spaced_key
from tradelens.operators.clean import drop_columns, drop_incomplete
from tradelens.operators.combine import join_suffixed, union_by_name
from tradelens.operators.merge import merge_snapshot
from tradelens.plans.stages import build_catalogue, english_common_names, source
from tradelens.operators.similarity import close_pairs
from tradelens.sources.files import read_csv, write_csv, write_parquet
from tradelens.workspace import stage_path, state_path


def catalogue_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded use: source names, species, databases, unmatched names and subcategories."""
    uses = source(spark, data_dir, "taxon_uses").distinct()
    return uses.groupBy("main_category", "standardized_use_type").agg(
        F.count_distinct("db_taxa_name").alias("n_names"),
        F.count_distinct("gbif_id").alias("n_species"),
        F.count_distinct("db").alias("n_dbs"),
        F.count_distinct(F.when(F.col("gbif_id").isNull(), F.col("db_taxa_name"))).alias("n_unmatched"),
        F.array_sort(F.collect_set("subcategory")).alias("subcategories"))


# Child rank and its parent rank, checked by taxonomy_consistency.
RANK_PARENTS = (("phylum", "kingdom"), ("class", "phylum"), ("order", "class"),
                ("family", "order"), ("genus", "family"), ("species", "genus"))


def taxonomy_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names placed under two or more parent names at the same rank."""
    tax = source(spark, data_dir, "taxonomy").distinct()
    pairs = tax.select(F.explode(F.array(*[
        F.struct(F.lit(child).alias("rank"), F.col(f"`{child}`").alias("name"),
                 F.col(f"`{parent}`").alias("parent"))
        for child, parent in RANK_PARENTS])).alias("p")).select("p.*")
    pairs = pairs.where(F.col("name").isNotNull() & F.col("parent").isNotNull())
    per_name = pairs.groupBy("rank", "name").agg(
        F.array_sort(F.collect_set("parent")).alias("parents"), F.count(F.lit(1)).alias("n_rows"))
    return per_name.where(F.size("parents") >= 2)


def match_quality_by_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source database: names, names by match type and mean match confidence."""
    tax = source(spark, data_dir, "taxonomy").select("db", "db_taxa_name", "match_type").distinct()
    conf = source(spark, data_dir, "taxa_names").select("db_taxa_name", "confidence")
    names = tax.join(conf, "db_taxa_name", "left")
    per_name = names.groupBy("db", "db_taxa_name").agg(
        F.collect_set("match_type").alias("types"), F.first("confidence", ignorenulls=True).alias("confidence"))

    def typed(t):
        return F.count_if(F.array_contains("types", t)).alias("n_" + t.lower())

    return per_name.groupBy("db").agg(
        F.count(F.lit(1)).alias("n_names"), typed("EXACT"), typed("FUZZY"), typed("HIGHERRANK"),
        typed("NONE"), F.avg("confidence").alias("mean_confidence"))


def cross_db_name_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched backbone key: databases, raw and clean spellings and match types."""
    tax = source(spark, data_dir, "taxonomy").where(F.col("gbif_id").isNotNull()).distinct()
    return tax.groupBy("gbif_id").agg(
        F.count_distinct("db").alias("n_dbs"), F.count_distinct("db_taxa_name").alias("n_raw_names"),
        F.count_distinct("db_taxa_name_clean").alias("n_clean_names"),
        F.array_sort(F.collect_set("match_type")).alias("match_types"),
        F.min("gbif_name").alias("gbif_name"))


def common_name_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """English common names shared by two or more species."""
    names = english_common_names(spark, data_dir).withColumn(
        "name_key", spaced_key(F.col("gbif_common_name")))
    names = names.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    per_key = names.groupBy("name_key").agg(
        F.count_distinct("gbif_id").alias("n_species"),
        F.array_sort(F.collect_set("gbif_id")).alias("species_ids"),
        F.array_sort(F.collect_set("gbif_common_name")).alias("spellings"))
    return per_key.where(F.col("n_species") >= 2)


# Thresholds of unmatched_names_report.
MAX_FUZZY_EDITS = 2
MIN_CONFIDENCE = 80


def unmatched_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names whose backbone match is missing or doubtful, with the uses relying on them."""
    names = source(spark, data_dir, "taxa_names")
    uses = source(spark, data_dir, "taxon_uses").groupBy("db_taxa_name").agg(F.count(F.lit(1)).alias("n_uses"))
    reason = (F.when(F.col("match_type") == "NONE", "unmatched")
              .when((F.col("match_type") == "FUZZY") & (F.col("edit_distance") >= MAX_FUZZY_EDITS), "fuzzy")
              .when(F.coalesce(F.col("confidence") < MIN_CONFIDENCE, F.lit(True)), "low_confidence"))
    flagged = names.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (flagged.join(uses, "db_taxa_name", "left")
            .select("db_taxa_name", "match_type", "confidence", "edit_distance", "reason",
                    F.coalesce("n_uses", F.lit(0)).cast("bigint").alias("n_uses")))


# Taxonomy columns removed before uses and taxonomy rows are cross-referenced.
CROSS_REFERENCE_DROPPED = ("species", "subspecies", "id_kingdom", "id_phylum", "id_class", "id_order",
                           "id_family", "id_genus", "id_species", "id_subspecies", "match_type",
                           "gbif_name", "gbif_rank", "kingdom", "phylum", "class", "order", "family",
                           "genus")


def cross_reference(uses: DataFrame, taxonomy: DataFrame, names: DataFrame,
                    catalogue_df: DataFrame) -> DataFrame:
    """Complete use rows paired with every catalogue row of the same standardized use.

    Uses and taxonomy are stacked by name, reduced to complete rows, given their English
    names, then equi-joined to the catalogue on the two use keys. The join multiplies rows
    within a use, as intended; incomplete rows are removed on both sides first so they never
    enter it.
    """
    stacked = drop_incomplete(drop_columns(union_by_name(uses, taxonomy), CROSS_REFERENCE_DROPPED))
    named = stacked.join(names, "gbif_id")
    keys = ["standardized_use_id", "standardized_use_type"]
    cat = drop_incomplete(catalogue_df)
    joined = drop_incomplete(join_suffixed(named, cat, keys))
    front = keys + ["gbif_id", "db", "db_taxa_name", "db_taxa_name_clean", "main_category",
                    "subcategory", "gbif_common_name"]
    return joined.select(*front, *[c for c in joined.columns if c not in front])


def cross_reference_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fully known recorded use paired with every catalogue entry of the same use."""
    return cross_reference(source(spark, data_dir, "taxon_uses"), source(spark, data_dir, "taxonomy"),
                           english_common_names(spark, data_dir), build_catalogue(spark, data_dir))


USE_KEYS = ("db", "db_taxa_name", "standardized_use_id")


def refresh_use_table(spark: SparkSession, table: str, delivery: DataFrame) -> DataFrame:
    """Merge a full delivery of recorded uses into the stored use table at path table.

    Keys of the delivery are inserted or updated (the last row in file order wins where the
    delivery repeats a key), keys absent from it are removed. Counts of inserted, updated
    and removed keys are kept under {table}/counts; rerunning a delivery changes nothing.
    """
    return merge_snapshot(spark, table, delivery, list(USE_KEYS))


def catalogue_refresh_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge taxon_uses, as the latest full delivery, into the stored use table."""
    table = table or state_path(spark, data_dir, "use_table")
    return refresh_use_table(spark, table, source(spark, data_dir, "taxon_uses"))


# Types of the use lookup's columns; text everywhere else.
USE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("db_taxa_name", T.StringType()),
    T.StructField("db_taxa_name_clean", T.StringType()),
    T.StructField("gbif_id", T.LongType()),
    T.StructField("standardized_use_id", T.LongType()),
    T.StructField("standardized_use_type", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])


def ingest_use_csv(spark: SparkSession, csv_path: str, out: str, mode: str = "error",
                   schema: T.StructType = USE_LOOKUP_SCHEMA, keep_bad: bool = False) -> DataFrame:
    """Read a use lookup CSV (header row), type its columns and persist it as Parquet.

    Columns are matched to the header by name and keep the header's order. A header missing
    a required column fails. A record whose integer field is not a number fails the job,
    unless keep_bad=True, which keeps it with NULL there.
    """
    header = read_csv(spark, csv_path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV header lacks required columns: {missing}")
    by_name = {f.name: f for f in schema.fields}
    text = read_csv(spark, csv_path, T.StructType(
        [T.StructField(c, T.StringType()) for c in header]))
    cols = []
    for c in header:
        f = by_name.get(c)
        if f is None or isinstance(f.dataType, T.StringType):
            cols.append(F.col(f"`{c}`"))
        else:
            value = F.col(f"`{c}`").try_cast(f.dataType)
            if not keep_bad:
                bad = F.col(f"`{c}`").isNotNull() & value.isNull()
                value = F.when(bad, F.raise_error(F.concat(F.lit(f"{c} is not a number: "), f"`{c}`"))).otherwise(value)
            cols.append(value.cast(f.dataType).alias(c))
    return write_parquet(text.select(*cols), out, mode)


def lookup_csv_ingest(spark: SparkSession, data_dir: str, mode: str = "reuse") -> DataFrame:
    """Round-trip taxon_uses through a CSV delivery and ingest it back as typed Parquet."""
    base = stage_path(spark, data_dir, "use_lookup", "taxon_uses")
    write_csv(source(spark, data_dir, "taxon_uses"), f"{base}/csv", mode)
    return ingest_use_csv(spark, f"{base}/csv", f"{base}/parquet", mode)


def suggest_name_matches(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The closest backbone species for each source name without a match of its own, for curators to confirm.

    All species at the smallest number of edits are proposed. A name without a species within
    max_distance edits gives one row without a proposal.
    """
    taxonomy = source(spark, data_dir, "taxonomy")
    names = taxonomy.where(F.col("match_type").isin("NONE", "HIGHERRANK")).select(F.col("db_taxa_name_clean").alias("source_name")).distinct()
    species = (taxonomy.where(F.col("gbif_rank").isin("SPECIES", "SUBSPECIES")).select("gbif_id", "gbif_name").dropna().distinct()
               .withColumn("spelling", F.lower("gbif_name")))
    close = close_pairs(names, "source_name", species, "spelling", max_distance)
    nearest = close.groupBy("source_name").agg(F.min("distance").alias("distance"))
    proposals = close.join(nearest, ["source_name", "distance"]).join(species, "spelling")
    return names.join(proposals, "source_name", "left").select("source_name", "gbif_id", "gbif_name", "distance")
