"""Results kept for each delivery of a growing table.

A table that grows by deliveries (crawls, daily exports) need not be processed again as a whole. Each
delivery is processed by itself, and its results are stored in a folder of their own. An entry in the
log then makes them current, so readers see all results of a delivery or none. A delivery that is sent
again unchanged is recognised by its content and skipped; a changed one takes the place of its earlier
copy. Nothing is deleted. One writer at a time may add to a store.

What reaches the driver is the log, with one short entry for each delivery.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.sources.files import path_exists, read_parquet

LOG = "number bigint, delivery string, digest string, folder string"

Keep = Callable[[str, DataFrame], DataFrame]


def content_digest(rows: DataFrame) -> str:
    """The number of rows and the sum of their hashes: the same for the same rows in any order."""
    cells = [x for c in rows.columns for x in (quoted(c), quoted(c).isNull())]
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells).cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


class DeliveryStore:
    """The current results of all deliveries in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def entries(self) -> dict[str | None, Row]:
        """The newest log entry of each delivery that is present."""
        log = f"{self.folder}/log"
        rows = read_parquet(self.spark, log).orderBy("number").collect() if path_exists(self.spark, log) else []
        return {name: r for name, r in {r["delivery"]: r for r in rows}.items() if r["folder"] is not None}

    def add(self, name: str | None, rows: DataFrame, build: Callable[[DataFrame, Keep], None], basis: str = "") -> bool:
        """Process a delivery and make its results current; False if they already are.

        build(rows, keep) calls keep(part, table) for each result, which stores the table and returns
        the stored copy. `basis` stands for whatever else the results depend on.
        """
        digest = f"{content_digest(rows)}:{basis}"
        known = self.entries().get(name)
        if known is not None and known["digest"] == digest:
            return False
        folder = f"{self.folder}/deliveries/{uuid.uuid4().hex}"

        def keep(part: str, table: DataFrame) -> DataFrame:
            table.write.parquet(f"{folder}/{part}")
            return read_parquet(self.spark, f"{folder}/{part}")

        build(rows, keep)
        self._log(name, digest, folder)
        return True

    def withdraw(self, name: str | None) -> None:
        """Take a delivery out of all results."""
        self._log(name, None, None)

    def keep_only(self, names: list[str | None]) -> None:
        """Withdraw the deliveries that are not among names."""
        for name in set(self.entries()) - set(names):
            self.withdraw(name)

    def read(self, part: str) -> DataFrame | None:
        """A result of all deliveries as one table, or None if there is no delivery.

        A column that only some deliveries have is NULL in the others.
        """
        folders = [f"{e['folder']}/{part}" for e in self.entries().values()]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders) if folders else None

    def _log(self, name: str | None, digest: str | None, folder: str | None) -> None:
        log = f"{self.folder}/log"
        last = read_parquet(self.spark, log).agg(F.max("number")).first()[0] if path_exists(self.spark, log) else 0
        entry = self.spark.createDataFrame([(last + 1, name, digest, folder)], LOG)
        entry.coalesce(1).write.mode("append").parquet(log)
