"""Named collections in a store: a format plus options.

A store is ``Store(fmt, root, options)``. For file formats (parquet, json,
csv) a collection is the folder ``<root>/<name>``. For ``mongodb`` a
collection maps to the public MongoDB Spark connector's ``database`` and
``collection`` options; the connector jar must be on the classpath.
Writes append by default, so a re-run adds rows again; pass
``mode="overwrite"`` only for a collection the caller owns.

The batch jobs on ratings and movies take a store in place of the folder of the stored
tables: they then read the collections ``ratings`` and ``movies``, or those that ``names`` gives for them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "json", "csv", "orc")


@dataclass(frozen=True)
class Store:
    fmt: str = "parquet"
    root: str = ""
    options: dict = field(default_factory=dict)
    names: dict = field(default_factory=dict)

    def collection_options(self, name: str) -> dict:
        """Reader and writer options that locate collection ``name``."""
        opts = dict(self.options)
        if self.fmt == "mongodb":
            opts.setdefault("database", self.root or "movielens")
            opts["collection"] = name
        elif self.fmt == "csv":
            opts.setdefault("header", "true")
            opts.setdefault("escape", '"')
        return opts

    def path(self, name: str) -> str | None:
        """Folder of collection ``name`` for file formats; None for a database."""
        return os.path.join(self.root, name) if self.fmt in FILE_FORMATS else None


def read_collection(spark: SparkSession, store: Store, name: str,
                    schema: StructType | None = None) -> DataFrame:
    """Scan collection ``name``; a declared ``schema`` avoids inference (and keeps maps as maps)."""
    reader = spark.read.format(store.fmt).options(**store.collection_options(name))
    if schema is not None:
        reader = reader.schema(schema)
    path = store.path(name)
    return reader.load(path) if path else reader.load()


def write_collection(df: DataFrame, store: Store, name: str, mode: str = "append",
                     partition_by: list[str] | None = None) -> None:
    """Write ``df`` to collection ``name`` (append by default)."""
    writer = df.write.format(store.fmt).mode(mode).options(**store.collection_options(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = store.path(name)
    if path:
        writer.save(path)
    else:
        writer.save()
