"""Tables with rows per key, of which an update writes only the buckets it changes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.streaming.sinks import names, publish, published


class KeyedTable:
    """Rows in hash buckets, merged with changes bucket by bucket.

    ``bucket`` is SQL of a row's bucket number; ``merge`` reduces the stored
    and the new rows of whole buckets to what is kept, in any order and split.
    An update writes the buckets it touches to a new folder, then publishes a
    list of all buckets with the position in the source that it took.  Readers
    see the table before or after an update, a repeated update changes nothing,
    and an interrupted one leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.bucket, self.merge = spark, root.rstrip("/"), schema, bucket, merge
        self._number = None

    def state(self) -> dict:
        """``position`` and the folder of each bucket in the newest version."""
        if self._number is None:
            self._number = max((int(n.removesuffix(".json")) for n in names(self.spark, f"{self.root}/_versions") if n.endswith(".json")), default=0)
        newest = published(self.spark, f"{self.root}/_versions/{self._number}.json") if self._number else None
        while later := published(self.spark, f"{self.root}/_versions/{self._number + 1}.json"):
            newest, self._number = later, self._number + 1
        return newest or {"position": -1, "buckets": {}}

    def folders(self, buckets: list[int] | None = None) -> list[str]:
        """The folders that hold the table, or the given buckets of it."""
        return [f"{self.root}/{folder}/bucket={b}" for b, folder in self.state()["buckets"].items()
                if buckets is None or int(b) in buckets]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        folders = self.folders(buckets)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Buckets that can hold the keys of ``rows``; there are no more than the table has."""
        return [r[0] for r in rows.select(F.expr(self.bucket).cast("long")).distinct().collect()]

    def near(self, rows: DataFrame) -> DataFrame:
        """The stored rows of those buckets; no other file is opened."""
        return self.read(self.buckets_of(rows))

    def update(self, changes: DataFrame, position: int, replaced: DataFrame | None = None) -> None:
        """Merge ``changes`` up to ``position`` of the source.

        Stored rows whose keys are in ``replaced`` are dropped first; ``changes``
        then has all that is known of them.
        """
        state = self.state()
        if position <= state["position"]:
            return
        changes = changes.persist()
        try:
            touched = self.buckets_of(changes)
            stored = self.read(touched)
            if replaced is not None:
                same = [stored[c].eqNullSafe(replaced[c]) for c in replaced.columns]
                stored = stored.join(replaced, same, "left_anti")
            rows = self.merge(stored.unionByName(changes)).withColumn("bucket", F.expr(self.bucket).cast("long"))
            folder = f"rows-{self._number + 1}-{uuid.uuid4().hex[:12]}"
            # A bucket is one file unless it is large.
            rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        finally:
            changes.unpersist()
        kept = {b: f for b, f in state["buckets"].items() if int(b) not in touched}
        new = {n.removeprefix("bucket="): folder for n in names(self.spark, f"{self.root}/{folder}") if n.startswith("bucket=")}
        if not publish(self.spark, f"{self.root}/_versions/{self._number + 1}.json", {"position": position, "buckets": kept | new}):
            raise RuntimeError(f"another job updated {self.root} at the same time")
