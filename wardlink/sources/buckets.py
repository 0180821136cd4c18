"""Catalog tables bucketed and sorted by one key, so operations on that key need no shuffle.

All tables in a store have the same number of buckets. A task that reads bucket n of each table
has every row for its keys, so Spark plans aggregations and joins without an exchange.

    <root>/layout.json            the bucket key and the number of buckets
    <root>/<table>/<random name>/ Parquet files, each with its bucket id in the file name
    <root>/<table>.json           manifest, written last: the table's folder, schema and hot keys
    <root>/<table>.<n>.json       manifest after the n-th merged delivery

These files hold all catalog metadata, so the tables can be opened without a persistent metastore.
A merge retains the previous folder, so in-flight readers can finish and an analysis can be
reproduced on the snapshot of an earlier delivery.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import quoted
from wardlink.operators import skew
from wardlink.operators.groups import aggregate, union_all
from wardlink.session import run_concurrently, get_shuffle_partitions
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.scratch import new_scratch_path, working_tables

# Sentinel delivery name for a table's initial load.
FIRST_LOAD = ""

_LAYOUT = "layout"


class BucketedStore:
    """A store of bucketed tables under `root`, or under a new folder in the shared scratch space.

    `key` is an integer column present in every table. For a new store, `buckets` defaults to the
    session's shuffle partition count; an existing store keeps its bucket count. Tables are
    registered as `<database>.<table>`, and the default database name is derived from the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        key: str,
        *,
        buckets: int | None = None,
        database: str | None = None,
    ) -> None:
        self.spark, self.key = spark, key
        self.root = root or new_scratch_path(spark, "buckets")
        self._files = SharedFileSystem(spark, self.root)
        if not self.has(_LAYOUT):
            self._record(
                _LAYOUT, key=key, buckets=buckets or get_shuffle_partitions(spark)
            )
        layout = self._recorded(_LAYOUT)
        self.buckets = layout["buckets"]
        if layout["key"] != key or buckets not in (None, self.buckets):
            raise ValueError(
                f"{self.root} has {self.buckets} buckets by {layout['key']}."
            )
        self._location = self._files.qualified(self.root)
        location_hash = hashlib.sha256(self._location.encode()).hexdigest()[:12]
        self.database = database or f"by_{key}_{location_hash}"
        # Dropping a database deletes its location, so point it at a folder with no data.
        database_location = quoted(f"{self._location}/_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
        )

    def has(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return f"{table}.json" in self._files.names(self.root)

    def write(self, table: str, rows: DataFrame) -> None:
        """Write `rows` unchanged as a new table. A partial write is not visible and can be retried.

        Each bucket is written by one task, as one file. Rows with a hot or null key would overload
        that task, so they bypass the shuffle and go to separate files in the same bucket.
        """
        if self.has(table):
            raise FileExistsError(f"{self.root} has a table {table} already.")
        hot_keys = self._hot_keys(rows)
        self._record(
            table, **self._save(table, self._placed(rows, hot_keys)), hot=hot_keys
        )

    def merge(self, delivery: str, tables: Mapping[str, DataFrame]) -> None:
        """Merge a delivery into existing `tables`. It must contain all rows for each of its keys.

        A key found in any delivered table has its stored rows replaced in all of them, so rows can
        be updated or deleted as well as inserted. Rows with a null key are appended. Columns are
        matched by name and missing ones are filled with null; a type change raises `ValueError`.

        Only the delivery is shuffled: each stored bucket is filtered and rewritten by the task
        that reads it. Tables that already have this delivery are skipped, so an interrupted merge
        can be retried. Until it completes, merging another delivery raises `ValueError`.
        """
        if delivery == FIRST_LOAD:
            raise ValueError("A delivery needs a name.")
        pending_tables = [
            table for table in tables if delivery not in self.deliveries(table)
        ]
        if not pending_tables:
            return
        prior_deliveries = [
            set(self.deliveries(table)) - {delivery} for table in tables
        ]
        if incomplete := set.union(*prior_deliveries) - set.intersection(
            *prior_deliveries
        ):
            raise ValueError(
                f"Only some tables have the delivery {min(incomplete)}; finish it."
            )
        for table in pending_tables:
            stored_types = {
                name.lower(): dtype for name, dtype in self._by_file(table).dtypes
            }
            for name, dtype in tables[table].dtypes:
                if stored_types.get(name.lower(), dtype) != dtype:
                    raise ValueError(
                        f"{table}.{name} is {stored_types[name.lower()]}, and not {dtype}."
                    )
        delivery_keys = (
            union_all(df.select(self.key) for df in tables.values()).dropna().distinct()
        )
        with working_tables(self.spark) as stage:
            delivery_keys = stage(delivery_keys)
            run_concurrently(
                self.spark,
                lambda t: self._merge(t, tables[t], delivery_keys, delivery),
                pending_tables,
            )

    def deliveries(self, table: str) -> list[str]:
        """Return the names of the deliveries merged into a table, oldest first."""
        return self._recorded(table).get("deliveries", [])

    def last_complete(self, tables: Iterable[str]) -> str:
        """Return the latest delivery merged into all `tables`, ignoring any incomplete merge."""
        first, *others = ([FIRST_LOAD, *self.deliveries(table)] for table in tables)
        return [name for name in first if all(name in history for history in others)][
            -1
        ]

    def unused_folders(self, table: str) -> list[str]:
        """List superseded or uncommitted folders, which the owner may delete when no job runs."""
        folders = (
            f"{table}/{name}" for name in self._files.names(f"{self.root}/{table}")
        )
        current_folder = self._recorded(table)["folder"]
        return [
            f"{self.root}/{folder}" for folder in folders if folder != current_folder
        ]

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table, creating or updating its catalog entry first."""
        return self._declared(f"{self.database}.{table}", self._recorded(table))

    def read_after(self, table: str, delivery: str) -> DataFrame:
        """Read a table's bucketed snapshot as of `delivery`. Later merges do not affect it.

        It is registered as `<table>_after_<n>` for the n-th merged delivery. Raises `ValueError` if
        the delivery was never merged, and `FileNotFoundError` if its folder has been deleted.
        """
        history = [FIRST_LOAD, *self.deliveries(table)]
        if delivery not in history:
            raise ValueError(f"{table} has no delivery {delivery}.")
        version = history.index(delivery)
        manifest = self._recorded(table, version)
        if not self._files.names(f"{self.root}/{manifest['folder']}"):
            raise FileNotFoundError(
                f"{self.root}/{manifest['folder']} has been cleared."
            )
        return self._declared(f"{self.database}.{table}_after_{version}", manifest)

    def per_key(self, aggregations: Mapping[str, Mapping[str, str]]) -> DataFrame:
        """Aggregate each table by key, returning one row per non-null key found in any table.

        A table's `aggregations` are null for keys that it does not contain. Bucket scans skip
        hot-key files using their statistics. Those files are read by many tasks instead, and only
        their partial aggregates are shuffled.
        """
        # A union preserves the partitioning shared by its inputs, unlike a full outer join.
        # Spark detects the shared partitioning only if each key is aliased to drop its qualifier.
        parts, key_sql = [], f"{self.key} AS _key"
        for table, exprs in aggregations.items():
            manifest = self._recorded(table)
            unskewed = self.read(table).filter(self._is_even(manifest["hot"]))
            parts.append(
                aggregate(unskewed, [self.key], **exprs).selectExpr(key_sql, *exprs)
            )
            if manifest["hot"]:
                hot_aggregates = aggregate(
                    self._hot_rows(table, manifest["hot"]), [self.key], **exprs
                )
                parts.append(
                    hot_aggregates.repartition(self.buckets, self.key).selectExpr(
                        key_sql, *exprs
                    )
                )
        final_exprs = {
            name: f"max({name})" for exprs in aggregations.values() for name in exprs
        }
        return aggregate(union_all(parts), [f"_key AS {self.key}"], **final_exprs)

    def _merge(
        self, table: str, rows: DataFrame, delivery_keys: DataFrame, delivery: str
    ) -> None:
        manifest = self._recorded(table)
        key = F.col(self.key)
        replaced_hot_keys = {
            value
            for (value,) in delivery_keys.filter(key.isin(manifest["hot"])).collect()
        }
        retained_hot_keys = [
            value for value in manifest["hot"] if value not in replaced_hot_keys
        ]
        new_hot_keys = self._hot_keys(rows, beside=self._by_file(table).count())
        # Shuffle the keys to the buckets: their count is unbounded, so a broadcast is unsafe.
        unskewed = self.read(table).filter(self._is_even(manifest["hot"]))
        parts = [
            unskewed.join(delivery_keys.hint("merge"), self.key, "anti").select(
                *map(_named, unskewed.columns)
            ),
            self._hot_rows(table, retained_hot_keys),
            self._by_file(table).filter(key.isNull()),
            self._placed(rows, new_hot_keys),
        ]
        deliveries = [*manifest.get("deliveries", []), delivery]
        self._record(
            f"{table}.{len(deliveries)}",
            **self._save(table, union_all(parts)),
            hot=sorted(retained_hot_keys + new_hot_keys),
            deliveries=deliveries,
            replaced=[*manifest.get("replaced", []), manifest["folder"]],
        )
        self.read(table)

    def _placed(self, rows: DataFrame, hot_keys: list[int]) -> DataFrame:
        is_unskewed = self._is_even(hot_keys)
        return (
            rows.filter(is_unskewed)
            .repartition(self.buckets, self.key)
            .union(rows.filter(~is_unskewed))
        )

    def _save(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Write bucketed files to a new folder without a shuffle; return the folder and schema."""
        folder = f"{table}/{uuid.uuid4().hex}"
        temp_table = f"{self.database}.draft_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").option(
            "path", f"{self._location}/{folder}"
        )
        writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(temp_table)
        self._forget(temp_table)
        schema_ddl = ", ".join(f"{_named(name)} {dtype}" for name, dtype in rows.dtypes)
        return {"folder": folder, "columns": schema_ddl}

    def _declared(self, name: str, manifest: dict) -> DataFrame:
        create_sql = f"""CREATE TABLE IF NOT EXISTS {name} ({manifest["columns"]}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets:d} BUCKETS
            LOCATION {quoted(self._location + "/" + manifest["folder"])}
            COMMENT {quoted(manifest["folder"])}"""
        self.spark.sql(create_sql)
        registered_folder = self.spark.catalog.getTable(name).description
        if registered_folder != manifest["folder"]:
            if registered_folder not in manifest.get("replaced", []):
                raise ValueError(
                    f"The catalog has another table {name}; choose another database."
                )
            self._forget(name)
            self.spark.sql(create_sql)
        return self.spark.table(name)

    def _forget(self, name: str) -> None:
        """Drop a table from the catalog. The tables are external, so its files are retained."""
        self.spark.sql(f"DROP TABLE {name}")

    def _by_file(self, table: str) -> DataFrame:
        """Read a table's files directly, so the scan is split by size instead of by bucket."""
        manifest = self._recorded(table)
        return self.spark.read.schema(manifest["columns"]).parquet(
            f"{self.root}/{manifest['folder']}"
        )

    def _hot_rows(self, table: str, hot_keys: list[int]) -> DataFrame:
        return self._by_file(table).filter(F.col(self.key).isin(hot_keys))

    def _hot_keys(self, rows: DataFrame, beside: int = 0) -> list[int]:
        """Find keys with more rows than an average bucket. There are fewer such keys than buckets.

        `beside` is the number of rows already stored in the buckets.
        """
        bucket_sql = f"pmod(hash({self.key}), {self.buckets:d})"
        bucket_sizes = dict(aggregate(rows, [bucket_sql], size="count(*)").collect())
        threshold = max(
            (sum(bucket_sizes.values()) + beside) // self.buckets, skew.FEW_ROWS
        )
        skewed_buckets = [
            n
            for n, size in bucket_sizes.items()
            if size + beside / self.buckets > 1.5 * threshold
        ]
        if not skewed_buckets:
            return []
        key_counts = aggregate(
            rows.filter(F.expr(bucket_sql).isin(skewed_buckets)),
            [self.key],
            size="count(*)",
        )
        return sorted(
            key
            for key, _ in key_counts.filter(f"size > {threshold}").dropna().collect()
        )

    def _is_even(self, hot_keys: list[int]) -> Column:
        return F.col(self.key).isNotNull() & ~F.col(self.key).isin(hot_keys)

    def _record(self, name: str, **metadata: object) -> None:
        self._files.create(f"{self.root}/{name}.json", json.dumps(metadata))

    def _recorded(self, name: str, version: int = -1) -> dict:
        """Read a version of the named manifest, by default the latest."""
        files = set(self._files.names(self.root))
        candidates = (
            f"{name}.{number}.json" if number else f"{name}.json" for number in count()
        )
        if not (committed := list(takewhile(files.__contains__, candidates))):
            raise FileNotFoundError(f"No finished table {name} under {self.root}")
        return json.loads(self._files.read(f"{self.root}/{committed[version]}"))


def _named(column: str) -> str:
    return f"`{column}`"
