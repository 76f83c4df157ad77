"""Tables kept current by key, stored as Parquet folders by a hash of the key.

A batch rewrites only the folders that hold its keys, with Spark's dynamic partition
overwrite.  The rewritten folders are first written beside the table: a run that stops
while they are put in place is finished by the next one, and rows that are sent again
replace themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from telesight.sources.files import create_empty, path_exists

FOLDERS = 32
_FOLDER = "key_folder"


def rows_with_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose key occurs in ``wanted`` (``left_anti``: does not); null is a key like any other."""
    wanted = wanted.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return rows.join(wanted, reduce(lambda a, b: a & b, [rows[k].eqNullSafe(wanted[f"_{k}"]) for k in keys]), how)


class KeyedTable:
    """A table under ``root`` with one row per ``keys``.

    ``placed_by`` names the keys that decide the folder (all by default), so that rows
    which are read together lie together.  It and ``folders`` stay the same for the
    whole life of a table.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
        placed_by: Sequence[str] | None = None, folders: int = FOLDERS,
    ):
        self.spark, self.schema, self.keys = spark, schema, list(keys)
        self.placed_by, self.folders = list(placed_by or keys), folders
        self.path, self._next = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/next"

    def _stored(self, path: str) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(_FOLDER, IntegerType())
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _with_folder(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_FOLDER, F.pmod(F.xxhash64(*self.placed_by), F.lit(self.folders)).cast("int"))

    def _beside(self, rows: DataFrame) -> DataFrame:
        """Stored rows of the folders that ``rows`` belong to."""
        found = [r[0] for r in self._with_folder(rows).select(_FOLDER).distinct().collect()]  # at most ``folders``
        return self._stored(self.path).where(F.col(_FOLDER).isin(found))

    def read(self) -> DataFrame:
        """All rows; none before the first batch."""
        return self._stored(self.path).drop(_FOLDER)

    def read_like(self, rows: DataFrame) -> DataFrame:
        """Stored rows that share the ``placed_by`` keys of ``rows``; only their folders are read."""
        return rows_with_keys(self._beside(rows), rows, self.placed_by).drop(_FOLDER)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, one per key, or replace those stored under their keys."""
        self._put_in_place()
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        merged = rows_with_keys(self._beside(rows), rows, self.keys, "left_anti").unionByName(self._with_folder(rows))
        # Rebalancing gives small folders one file each and splits large ones over tasks.
        merged.hint("rebalance", F.col(_FOLDER)).write.mode("overwrite").partitionBy(_FOLDER).parquet(self._next)
        self._put_in_place()

    def _put_in_place(self) -> None:
        done = f"{self._next}/_in_place"
        if path_exists(self.spark, f"{self._next}/_SUCCESS") and not path_exists(self.spark, done):
            folders = self._stored(self._next).hint("rebalance", F.col(_FOLDER))
            folders.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_FOLDER).parquet(self.path)
            create_empty(self.spark, done)
