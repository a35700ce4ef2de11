"""Named jobs over the advert crawl (listings), the taxonomy, the common names and the
recorded uses. Each job takes (spark, data_dir), where data_dir holds one Parquet file or
folder per table, and returns a DataFrame."""
