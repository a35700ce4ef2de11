"""Adverts for the public: no handles, addresses or free text, yet one seller's adverts stay linked.

Sellers appear under pseudonyms: HMAC-SHA-256 of the seller key under a secret. Whoever has the secret
gets the same pseudonyms in every release; nobody else can compute one from a handle. The secret only
travels to Python workers inside a function. It is never part of a query plan, which Spark would write
to its event log, nor of any output.
"""

from __future__ import annotations

import hmac
import os
import secrets
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import seller_key, utc_day, utc_time
from tradelens.plans.stages import tagged_species
from tradelens.sources.files import read_csv, write_csv
from tradelens.workspace import state_path

SECRET_VARIABLE = "RELEASE_SECRET"


def pseudonym(key: Column, secret: str) -> Column:
    """A code for each key, the same for equal keys; NULL for NULL."""
    raw = secret.encode()

    @F.pandas_udf("string")
    def coded(keys: pd.Series) -> pd.Series:
        return keys.map(lambda text: None if text is None else hmac.digest(raw, text.encode(), "sha256").hex())

    return coded(key)


def public_release(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write the cleaned adverts, stripped of what identifies a seller, as CSV with a header row, and return them.

    The secret comes from the argument or the environment variable RELEASE_SECRET. Without either, a
    random one is used and forgotten, so the pseudonyms of this release match no other.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    out = out or state_path(spark, data_dir, f"public_release/{uuid.uuid4().hex}")
    month = F.trunc(utc_day(utc_time(F.col("retrieved"))), "month")
    released = tagged_species(spark, data_dir).select(
        "id", pseudonym(seller_key(F.col("seller")), secret).alias("seller_code"), month.alias("month"), "domain", "country", "label_product",
        "species", "price_usd")
    write_csv(released, out)
    return read_csv(spark, out, released.schema)
