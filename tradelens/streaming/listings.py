"""Streaming jobs over the advert crawl.

Every job reads crawl files with readStream, renames columns to their safe names, drops
ids seen before with Spark's stateful dropDuplicates (restored from the checkpoint after a
restart), and hands each micro-batch to foreachBatch. A batch writes only into folders
named by its batch id, with overwrite, so replaying a batch after a failure rewrites the
same folder with the same rows: nothing is lost or written twice. Readers take the union
of the batch folders (merge on read). Tables that are read again with each batch are merged
as they grow, so that a reader opens few folders however long the stream has run.

Each job's (spark, data_dir) form streams the stored listings table to the end with an
availableNow trigger and returns the resulting table; the *_stream functions take any
source folder and output folder for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import ANIMAL_LABELS, utc_hour, utc_time
from tradelens.operators.clean import sanitize_columns
from tradelens.operators.tagging import extract_first_term
from tradelens.operators.versions import latest_per_key
from tradelens.plans.adverts import validation_reasons
from tradelens.plans.stages import term_dictionary
from tradelens.sources.files import _hadoop_path
from tradelens.workspace import state_path, table_path

BATCH_COL = "batch_id"


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob
    matching only that file (the file source watches folders)."""
    p, fs = _hadoop_path(spark, source)
    if fs.getFileStatus(p).isDirectory():
        return source
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawl files under source as a stream with safe column names, one row per new id."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return sanitize_columns(reader.parquet(stream_path(spark, source))).dropDuplicates(["id"])


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_COL}={batch_id}"


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Union of the completed batch folders under folder (empty table of schema if there are none).

    What an interrupted write left behind is ignored until the batch is replayed.
    """
    pattern, fs = _hadoop_path(spark, f"{folder}/{BATCH_COL}=*/_SUCCESS")
    done = [str(status.getPath().getParent()) for status in fs.globStatus(pattern) or []]
    if not done:
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema + f", {BATCH_COL} int")
    reader = spark.read.option("basePath", folder)
    return (reader if schema is None else reader.schema(schema)).parquet(*done)


def _holders(start: int, end: int) -> list[int]:
    """The merged batches that together hold every batch from start up to, but without, end."""
    held = []
    while end > start:
        held.append(end - 1)
        end &= end - 1
    return held


def write_merged(batch: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch merged with some of those before it: every second batch takes in one, every fourth three, and so on.

    A row is written once for each doubling of the number of batches, not with every batch, and
    a reader opens at most one folder for each doubling. Only earlier folders are read, so a
    batch can be replayed. `merge` must give the same for merged parts as for all their rows.
    """
    earlier = [_batch_path(folder, b) for b in _holders(batch_id & (batch_id + 1), batch_id)]
    if earlier:
        stored = batch.sparkSession.read.option("mergeSchema", "true").parquet(*earlier)
        batch = batch.unionByName(stored, allowMissingColumns=True)
    merge(batch).write.mode("overwrite").parquet(_batch_path(folder, batch_id))


def read_merged(spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], schema: str | None = None,
                before: int | None = None) -> DataFrame:
    """All batches of write_merged, or those before one, as one table (empty table of schema if there are none)."""
    pattern, fs = _hadoop_path(spark, f"{folder}/{BATCH_COL}=*/_SUCCESS")
    done = [int(status.getPath().getParent().getName().split("=")[1]) for status in fs.globStatus(pattern) or []]
    end = max(done, default=-1) + 1 if before is None else before
    if not end:
        return spark.createDataFrame([], schema) if schema else read_batches(spark, folder)
    held = [_batch_path(folder, b) for b in _holders(0, end)]
    rows = spark.read.option("mergeSchema", "true").parquet(*held)
    return rows if len(held) == 1 else merge(rows)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through handler, then stop; resumes from checkpoint."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: str, out: str) -> None:
    """Append new crawl rows to out/table; rows breaking the feed rules also go to out/quarantine."""
    stream = listing_stream(spark, source).withColumn("retrieved_ts", utc_time(F.col("retrieved")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reasons", validation_reasons(batch)).persist()
        checked.drop("reasons").write.mode("overwrite").parquet(_batch_path(f"{out}/table", batch_id))
        (checked.where(F.size("reasons") > 0)
         .write.mode("overwrite").parquet(_batch_path(f"{out}/quarantine", batch_id)))
        checked.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")


def stream_ingest_listings(spark: SparkSession, data_dir: str, source: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Stream the crawl into the append-only ingest table and return it (one row per id)."""
    out = out or state_path(spark, data_dir, "stream_ingest")
    ingest_stream(spark, source or table_path(data_dir, "listings"), out)
    return read_batches(spark, f"{out}/table").drop(BATCH_COL)


# ---------------------------------------------------------------- current state

def latest_crawls(rows: DataFrame) -> DataFrame:
    """For each url the row of its latest crawl."""
    return latest_per_key(rows, ["url"], [utc_time(F.col("retrieved")), F.col("id")])


def current_state_stream(spark: SparkSession, source: str, out: str) -> None:
    """Upsert arriving crawls into out/merged, keyed by url; the latest crawl wins."""
    run_to_end(listing_stream(spark, source), lambda batch, batch_id: write_merged(batch, f"{out}/merged", batch_id, latest_crawls),
               f"{out}/_checkpoint")


def read_current_state(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The current-state table: for each url the latest crawl across all batches."""
    return read_merged(spark, f"{out}/merged", latest_crawls).select(*columns)


def stream_current_listings(spark: SparkSession, data_dir: str, source: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Live current-state table of adverts keyed by url, after streaming the whole crawl."""
    source = source or table_path(data_dir, "listings")
    out = out or state_path(spark, data_dir, "current_adverts_stream")
    current_state_stream(spark, source, out)
    columns = sanitize_columns(spark.read.parquet(source)).columns
    return read_current_state(spark, out, columns)


# ---------------------------------------------------------------- hourly counts

VISITS = "domain string, hour_start timestamp, url string, n_rows bigint, n_animal bigint"


def add_up_visits(visits: DataFrame) -> DataFrame:
    """Rows per marketplace, hour and url, in the order of hours so that a reader can skip the others."""
    return (visits.groupBy("domain", "hour_start", "url").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_animal").alias("n_animal"))
            .sortWithinPartitions("hour_start"))


def hourly_counts_stream(spark: SparkSession, source: str, out: str) -> None:
    """Maintain per-marketplace hourly counts; late rows update their own hour.

    out/facts keeps the number of rows per marketplace, hour and url; ids are new in every
    batch, so these add up. Its files are few, however many hours a batch has. out/counts/batch_id=N holds the recomputed
    counts of the cells batch N touched; out/late/batch_id=N counts the rows of batch N
    whose hour had already been reported by an earlier batch.
    """
    stream = listing_stream(spark, source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("domain", utc_hour(utc_time(F.col("retrieved"))).alias("hour_start"), "url", F.lit(1).cast("bigint").alias("n_rows"),
                            F.coalesce(F.col("label") == "animal product", F.lit(False)).cast("bigint").alias("n_animal"))
        visits = add_up_visits(rows.where(F.col("hour_start").isNotNull())).persist()
        cells = visits.select("domain", "hour_start").distinct()
        first, last = visits.agg(F.min("hour_start"), F.max("hour_start")).first()
        earlier = (read_merged(spark, f"{out}/facts", add_up_visits, VISITS, before=batch_id)
                   .where(F.col("hour_start").between(first, last)).join(cells, ["domain", "hour_start"], "left_semi"))
        counts = add_up_visits(earlier.select(*visits.columns).unionByName(visits)).groupBy("domain", "hour_start").agg(
            F.sum("n_rows").alias("n_rows"), F.count("url").alias("n_urls"), F.sum("n_animal").alias("n_animal"))
        counts.write.mode("overwrite").parquet(_batch_path(f"{out}/counts", batch_id))
        reported = earlier.select("domain", "hour_start").distinct()
        n_late = visits.join(reported, ["domain", "hour_start"], "left_semi").agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_late"))
        n_late.write.mode("overwrite").parquet(_batch_path(f"{out}/late", batch_id))
        write_merged(visits, f"{out}/facts", batch_id, add_up_visits)
        visits.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest counts of every (domain, hour) cell across all batches."""
    counts = read_batches(spark, f"{out}/counts")
    w = Window.partitionBy("domain", "hour_start").orderBy(F.desc(BATCH_COL))
    return (counts.withColumn("__r", F.row_number().over(w)).where("__r = 1")
            .select("domain", "hour_start", "n_rows", "n_urls", "n_animal"))


def stream_hourly_domain_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                                out: str | None = None) -> DataFrame:
    """Hourly crawl volume per marketplace after streaming the whole crawl."""
    out = out or state_path(spark, data_dir, "hourly_counts_stream")
    hourly_counts_stream(spark, source or table_path(data_dir, "listings"), out)
    return read_hourly_counts(spark, out)


# ---------------------------------------------------------------- tagging

def tag_stream(spark: SparkSession, source: str, dictionary: DataFrame, out: str) -> None:
    """Tag each new advert with the first species name of its title; append to out/tagged."""
    stream = listing_stream(spark, source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # matching reads the titles more than once
        tagged = extract_first_term(batch, "title", dictionary, "gbif_common_name")
        (tagged.select("id", "url", "retrieved", "domain", "seller", "gbif_common_name")
         .write.mode("overwrite").parquet(_batch_path(f"{out}/tagged", batch_id)))
        batch.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")


def stream_tag_listings(spark: SparkSession, data_dir: str, source: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Adverts tagged with species names as they arrive, after streaming the whole crawl."""
    out = out or state_path(spark, data_dir, "stream_tag")
    dictionary = term_dictionary(spark, data_dir)
    tag_stream(spark, source or table_path(data_dir, "listings"), dictionary, out)
    return read_batches(spark, f"{out}/tagged").drop(BATCH_COL)


# ---------------------------------------------------------------- seller alerts

ALERT_LABEL = "animal product"
ALERT_THRESHOLD = 20
ALERT_WINDOW_SECONDS = 7 * 86400
# How far behind the newest crawl time an alert must lie before it is final and emitted.
ALERT_DELAY_SECONDS = 3 * 86400


def add_up_stamps(stamps: DataFrame) -> DataFrame:
    """Rows per seller and second."""
    return stamps.groupBy("seller", "ts").agg(F.sum("n").alias("n"))


def alert_candidates(stamps: DataFrame, threshold: int = ALERT_THRESHOLD,
                     window_seconds: int = ALERT_WINDOW_SECONDS) -> DataFrame:
    """Per seller, the earliest time t at which its rows in (t - window, t] reach threshold.

    stamps holds (seller, ts, n): rows per seller and second. Their number per seller is
    bounded by the clock's resolution, so even a seller with a large share of all rows
    sorts a bounded list. Rows are added at their time and taken away when they leave the window, so
    one running sum counts them, however many a window holds.
    """
    leaves = F.col("ts") + F.make_dt_interval(secs=F.lit(window_seconds))
    steps = stamps.select("seller", F.inline(F.array(F.struct("ts", "n"), F.struct(leaves.alias("ts"), (-F.col("n")).alias("n")))))
    w = Window.partitionBy("seller").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = steps.withColumn("n_in_window", F.sum("n").over(w))
    return (counted.where(F.col("n_in_window") >= threshold).groupBy("seller")
            .agg(F.min_by(F.struct("ts", "n_in_window"), "ts").alias("a"))
            .select("seller", F.col("a.ts").alias("alert_time"), F.col("a.n_in_window").alias("n_in_window")))


def seller_alert_stream(spark: SparkSession, source: str, out: str,
                        delay_seconds: int = ALERT_DELAY_SECONDS) -> None:
    """Emit one alert per seller when its animal-product adverts in 7 days first reach 20.

    An alert is emitted once the newest crawl time is delay_seconds past it, so rows arriving
    up to that late still count; flush_alerts emits the rest when the input is complete.
    """
    stream = listing_stream(spark, source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamps = (batch.where((F.col("label") == ALERT_LABEL) & F.col("seller").isNotNull())
                  .select("seller", utc_time(F.col("retrieved")).alias("ts"))
                  .where(F.col("ts").isNotNull()).withColumn("n", F.lit(1).cast("bigint")))
        write_merged(stamps, f"{out}/merged", batch_id, add_up_stamps)
        _emit_alerts(spark, out, batch_id, delay_seconds)

    run_to_end(stream, handle, f"{out}/_checkpoint")


def _emit_alerts(spark: SparkSession, out: str, batch_id: int, delay_seconds: int | None) -> None:
    stamps = read_merged(spark, f"{out}/merged", add_up_stamps, STAMPS)
    # A replayed batch writes its own alerts anew; those of all others, earlier flushes included, stand.
    emitted = read_batches(spark, f"{out}/alerts", ALERTS).where(F.col(BATCH_COL) != batch_id)
    open_stamps = stamps.join(emitted.select("seller"), "seller", "left_anti")
    found = alert_candidates(open_stamps)
    if delay_seconds is not None:
        horizon = stamps.agg(F.max("ts")).scalar()
        found = found.where(F.unix_timestamp("alert_time") <= F.unix_timestamp(horizon) - delay_seconds)
    found.write.mode("overwrite").parquet(_batch_path(f"{out}/alerts", batch_id))


FINAL_BATCH = 2**31 - 1


STAMPS = "seller string, ts timestamp, n bigint"
ALERTS = "seller string, alert_time timestamp, n_in_window bigint"


def flush_alerts(spark: SparkSession, out: str) -> None:
    """Emit every remaining alert, for a finished input; each flush writes a folder of its own."""
    pattern, fs = _hadoop_path(spark, f"{out}/alerts/{BATCH_COL}={FINAL_BATCH // 10**6}*/_SUCCESS")
    _emit_alerts(spark, out, FINAL_BATCH - len(fs.globStatus(pattern) or []), None)


def stream_seller_alerts(spark: SparkSession, data_dir: str, source: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Seller alerts after streaming the whole crawl and flushing the pending ones.

    The table follows from all rows seen, whatever order they came in; out/alerts is the log of
    what was emitted, once per seller, as it was known then.
    """
    out = out or state_path(spark, data_dir, "seller_alerts_stream")
    seller_alert_stream(spark, source or table_path(data_dir, "listings"), out)
    flush_alerts(spark, out)
    return alert_candidates(read_merged(spark, f"{out}/merged", add_up_stamps, STAMPS))


# ---------------------------------------------------------------- species first seen

def species_first_seen_stream(spark: SparkSession, source: str, dictionary: DataFrame, out: str) -> None:
    """Alert the first time each species name appears; correct it when a late row is earlier."""
    stream = listing_stream(spark, source).where(F.col("label_product").isin(*ANIMAL_LABELS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = (extract_first_term(batch, "title", dictionary, "tag")
                  .select(F.lower("tag").alias("species"), utc_time(F.col("retrieved")).alias("first_seen"),
                          "id", "url", "domain", "seller")
                  .where(F.col("species").isNotNull() & F.col("first_seen").isNotNull()))
        best = (tagged.groupBy("species")
                .agg(F.min(F.struct("first_seen", "id", "url", "domain", "seller")).alias("b"))
                .select("species", "b.*"))
        earlier = read_batches(spark, f"{out}/alerts",
                               "species string, first_seen timestamp, id bigint, url string, domain string, "
                               "seller string, kind string").where(F.col(BATCH_COL) < batch_id)
        known = (earlier.groupBy("species").agg(F.min(F.struct("first_seen", "id")).alias("k"))
                 .select("species", F.col("k.first_seen").alias("__t"), F.col("k.id").alias("__i")))
        joined = best.join(known, "species", "left")
        new = F.col("__t").isNull()
        earlier_row = F.struct("first_seen", "id") < F.struct(F.col("__t"), F.col("__i"))
        (joined.where(new | earlier_row)
         .withColumn("kind", F.when(new, "first").otherwise("correction"))
         .drop("__t", "__i")
         .write.mode("overwrite").parquet(_batch_path(f"{out}/alerts", batch_id)))
        batch.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")


def stream_species_first_seen(spark: SparkSession, data_dir: str, source: str | None = None,
                              out: str | None = None) -> DataFrame:
    """First appearance of each species name, after streaming the whole crawl."""
    out = out or state_path(spark, data_dir, "stream_species")
    species_first_seen_stream(spark, source or table_path(data_dir, "listings"),
                              term_dictionary(spark, data_dir), out)
    alerts = read_batches(spark, f"{out}/alerts").drop(BATCH_COL)
    return (alerts.groupBy("species").agg(F.min(F.struct("first_seen", "id", "url", "domain", "seller")).alias("b"))
            .select("species", "b.*"))
