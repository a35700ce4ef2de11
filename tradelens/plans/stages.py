"""The core pipeline: ingest, deduplicate, clean, build the catalogue, tag and unify.

Stages that later jobs share are written once as Parquet under the shared stage folder
(see tradelens.workspace) and read back, which cuts the lineage and lets every report
start from the stored table. mode='reuse' keeps a completed earlier write; 'overwrite'
and 'error' are the other choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import ANIMAL_LABELS, recode_values
from tradelens.operators.clean import (
    column_means,
    dedup_rows,
    drop_columns,
    filter_in,
    impute_mean,
    numeric_columns,
    sanitize_columns,
)
from tradelens.operators.combine import union_by_name
from tradelens.operators.tagging import attach_first_term, build_dictionary, first_of_mentions, mentions_by_text
from tradelens.functions.columns import utc_time
from tradelens.operators.merge import merge_new_files
from tradelens.sources.files import materialize, read_parquet, write_parquet
from tradelens.workspace import stage_path, state_path, table_path

LOOKUPS = ("taxonomy", "taxon_uses", "common_names")

# Columns the tagged adverts drop before they are stacked on the catalogue.
TAGGED_DROPPED = ("retrieved", "production_data", "category", "seller_type", "seller_url",
                  "ships_to", "id", "loc_name", "lat", "lon", "country", "score_product",
                  "label", "score")

# Rank columns removed from the catalogue: the source, the subspecies and seven rank keys.
CATALOGUE_DROPPED = ("db", "subspecies", "id_kingdom", "id_phylum", "id_class", "id_order",
                     "id_family", "id_genus", "id_species", "id_subspecies")

# Fixed use columns given to every tagged advert.
TAGGED_USE_TYPE = "dead animal"
TAGGED_MAIN_CATEGORY = "dead/raw"
TAGGED_SUBCATEGORY = {"an animal body part": "animal fibers"}
TAGGED_SUBCATEGORY_DEFAULT = "dead (whole animal)"


def source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A source table as stored, with every column that any of its files has.

    Files that give one column different types stop the job; read_reconciled settles such differences.
    """
    return spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, table))


def renamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings files as one table with safe column names (lazy, nothing written)."""
    return sanitize_columns(source(spark, data_dir, "listings"))


def ingest_listings(spark: SparkSession, data_dir: str, out: str | None = None,
                    mode: str = "reuse") -> DataFrame:
    """Persist the renamed crawl as Parquet and return the stored copy."""
    out = out or stage_path(spark, data_dir, "ingest_listings", "listings")
    return write_parquet(renamed_listings(spark, data_dir), out, mode)


def distinct_listings(spark: SparkSession, data_dir: str, mode: str = "reuse") -> DataFrame:
    """Renamed crawl without exact duplicate rows; re-crawls of an address all stay."""
    return materialize(spark, stage_path(spark, data_dir, "distinct_listings", "listings"),
                       lambda: dedup_rows(renamed_listings(spark, data_dir)), mode)


def clean(distinct: DataFrame, labels=ANIMAL_LABELS) -> DataFrame:
    """Impute int and double gaps with whole-table means, then keep the chosen labels."""
    cols = numeric_columns(distinct)
    imputed = impute_mean(distinct, cols, column_means(distinct, cols))
    return filter_in(imputed, "label_product", labels)


def clean_listings(spark: SparkSession, data_dir: str, out: str | None = None,
                   mode: str = "reuse") -> DataFrame:
    """Deduplicated, mean-imputed adverts for real animals or animal body parts, persisted."""
    out = out or stage_path(spark, data_dir, "clean_listings", "listings")
    return materialize(spark, out, lambda: clean(distinct_listings(spark, data_dir)), mode)


def english_names(common_names: DataFrame) -> DataFrame:
    """English vernacular names (gbif_id, gbif_common_name), rows and spellings as stored."""
    return (common_names.where(F.col("english_name_of_language") == "English")
            .select("gbif_id", "gbif_common_name"))


def english_common_names(spark: SparkSession, data_dir: str, out: str | None = None,
                         mode: str = "reuse") -> DataFrame:
    """Persist the English names, with copies of taxonomy and taxon_uses alongside."""
    out = out or stage_path(spark, data_dir, "lookups", *LOOKUPS)
    names = materialize(spark, f"{out}/english_common_names",
                        lambda: english_names(source(spark, data_dir, "common_names")), mode)
    for table in ("taxonomy", "taxon_uses"):
        materialize(spark, f"{out}/{table}", lambda t=table: source(spark, data_dir, t), mode)
    return names


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct English common names, exact and case-sensitive, without NULL and ''."""
    return build_dictionary(english_common_names(spark, data_dir), "gbif_common_name", "term")


def catalogue(uses: DataFrame, taxonomy: DataFrame, names: DataFrame,
              keep_names: bool = False) -> DataFrame:
    """Taxonomy inner-joined to English names on id_species, full-joined to uses by name.

    keep_names=False keeps only the uses side's db_taxa_name and db_taxa_name_clean, so
    rows found only in the taxonomy have NULL there; keep_names=True falls back to the
    taxonomy's values. NULL keys never match and repeated keys multiply rows.
    """
    named = (taxonomy.withColumnsRenamed({"db_taxa_name": "_tax_name",
                                          "db_taxa_name_clean": "_tax_clean"})
             .join(names.select(F.col("gbif_id").alias("_name_id"), "gbif_common_name"),
                   F.col("id_species") == F.col("_name_id"))
             .drop("_name_id", "gbif_id", "db"))
    joined = uses.join(named, uses["db_taxa_name"] == named["_tax_name"], "full")
    rest = [c for c in named.columns if not c.startswith("_tax_")
            and c not in CATALOGUE_DROPPED and c != "gbif_common_name"]
    out = []
    for c in uses.columns:
        if c == "db":
            continue
        if keep_names and c == "db_taxa_name":
            out.append(F.coalesce(uses["db_taxa_name"], F.col("_tax_name")).alias(c))
        elif keep_names and c == "db_taxa_name_clean":
            out.append(F.when(uses["db_taxa_name"].isNotNull(), uses["db_taxa_name_clean"])
                       .otherwise(F.col("_tax_clean")).alias(c))
        else:
            out.append(uses[c])
    return joined.select(*out, *[named[c] for c in rest], named["gbif_common_name"])


def build_catalogue(spark: SparkSession, data_dir: str, out: str | None = None,
                    mode: str = "reuse") -> DataFrame:
    """The species-use catalogue, persisted as Parquet."""
    out = out or stage_path(spark, data_dir, "catalogue", *LOOKUPS)
    lookups = stage_path(spark, data_dir, "lookups", *LOOKUPS)
    names = english_common_names(spark, data_dir)
    return materialize(
        spark, out,
        lambda: catalogue(read_parquet(spark, f"{lookups}/taxon_uses"),
                          read_parquet(spark, f"{lookups}/taxonomy"), names),
        mode)


def catalogue_keep_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue that keeps the taxonomy's source name on rows with no recorded use."""
    return catalogue(source(spark, data_dir, "taxon_uses"), source(spark, data_dir, "taxonomy"),
                     english_names(source(spark, data_dir, "common_names")), keep_names=True)


def title_mentions(spark: SparkSession, data_dir: str, mode: str = "reuse") -> DataFrame:
    """Each distinct cleaned title that names a species, with all such names (title, mentions), persisted for all tags."""
    return materialize(
        spark, stage_path(spark, data_dir, "titles_with_species", "listings", "common_names"),
        lambda: mentions_by_text(clean_listings(spark, data_dir), "title", term_dictionary(spark, data_dir)).withColumnRenamed("text", "title"),
        mode)


def title_tags(spark: SparkSession, data_dir: str, tie: str = "dictionary") -> DataFrame:
    """First species name of each distinct cleaned title that names one (title, tag)."""
    return first_of_mentions(title_mentions(spark, data_dir), "title", "tag", tie)


def tag(cleaned: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the first species name of each title and the fixed use columns; drop the rest."""
    tagged = attach_first_term(cleaned, "title", tags, "tag", "gbif_common_name")
    tagged = tagged.withColumns({
        "standardized_use_type": F.lit(TAGGED_USE_TYPE),
        "subcategory": recode_values(F.col("label_product"), TAGGED_SUBCATEGORY,
                                     TAGGED_SUBCATEGORY_DEFAULT),
        "main_category": F.lit(TAGGED_MAIN_CATEGORY),
    })
    return drop_columns(tagged, TAGGED_DROPPED)


def tag_listings(spark: SparkSession, data_dir: str, out: str | None = None,
                 mode: str = "reuse") -> DataFrame:
    """Cleaned adverts tagged with species names, persisted; a rerun reuses the stored tags."""
    out = out or stage_path(spark, data_dir, "tag_listings", "listings", "common_names")
    return materialize(spark, out,
                       lambda: tag(clean_listings(spark, data_dir), title_tags(spark, data_dir)),
                       mode)


def tagged_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts, all columns, with tag (the title's first species name as spelt there)
    and species (the tag lower-cased). Every cleaned row, re-crawls included, is kept."""
    tagged = attach_first_term(clean_listings(spark, data_dir), "title",
                               title_tags(spark, data_dir), "tag", "tag")
    return tagged.withColumn("species", F.lower("tag"))


def listing_current_state(spark: SparkSession, data_dir: str, mode: str = "reuse") -> DataFrame:
    """One row per advert address: its latest crawl, all columns unchanged.

    The table is stored, and a call merges into it only the crawl files that arrived since the
    last one, in whatever order they come. mode='overwrite' builds it again from all files.
    """
    return merge_new_files(spark, state_path(spark, data_dir, "current_state"), source(spark, data_dir, "listings"),
                           ["url"], [utc_time(F.col("retrieved")), F.col("id")], sanitize_columns,
                           rebuild=mode == "overwrite")


def unify(catalogue_df: DataFrame, tagged: DataFrame) -> DataFrame:
    """Stack catalogue rows on tagged adverts by column name, padding absent columns."""
    return union_by_name(catalogue_df, tagged)


def unified_dataset(spark: SparkSession, data_dir: str, out: str | None = None,
                    mode: str = "reuse") -> DataFrame:
    """Catalogue and tagged adverts in one table, exported as CSV and JSON Lines."""
    from tradelens.sources.files import write_csv, write_json

    out = out or stage_path(spark, data_dir, "unified", "listings", *LOOKUPS)
    table = materialize(spark, f"{out}/parquet",
                        lambda: unify(build_catalogue(spark, data_dir),
                                      tag_listings(spark, data_dir)), mode)
    write_csv(table, f"{out}/csv", mode)
    write_json(table, f"{out}/json", mode)
    return table
