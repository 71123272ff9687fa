"""Versioned store for tables, records and models on shared storage.

Saving an artifact replaces what readers see without modifying existing files: each save writes a
new version directory, which is committed by its completion marker. A job that fails mid-write
therefore leaves the previous version current, and a table can be overwritten from its own data.
"""

import io
import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens.sources import files

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream reads still
    benefit from column pruning, and joins are planned from the result's actual size.
    """
    spark = df.sparkSession
    scratch_dir = files.create_scratch_folder(spark)
    df.write.mode("append").parquet(scratch_dir, compression=compression)
    return spark.read.schema(df.schema).parquet(scratch_dir)


class Store:
    """A directory of named, versioned artifacts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.published: list[str] = []

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str | None) -> "Store":
        """Open the store in ``work_dir``, defaulting to an empty store in the shared directory."""
        return cls(spark, work_dir or files.new_shared_path(spark, "work"))

    def child(self, name: str) -> "Store":
        """Return a store in a subdirectory that shares this store's ``published`` list."""
        child = Store(self.spark, f"{self.root}/{name}")
        child.published = self.published
        return child

    def versions(self, name: str) -> Iterator[tuple[int, str]]:
        """Yield the number and directory of each committed version of an artifact, latest first."""
        for entry in reversed(files.list_folder(self.spark, f"{self.root}/{name}")):
            version_dir = f"{self.root}/{name}/{entry}"
            if files.exists(self.spark, f"{version_dir}/{COMPLETION_MARKER}"):
                yield int(entry.partition("-")[0]), version_dir

    def version(self, name: str) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version_number for version_number, _ in self.versions(name)), -1)

    def has(self, *names: str) -> bool:
        """Return whether every named artifact has a committed version."""
        return all(self.version(name) >= 0 for name in names)

    def location(self, name: str) -> str:
        """Return the directory of an artifact's latest committed version."""
        for _, version_dir in self.versions(name):
            return version_dir
        raise FileNotFoundError(f"Nothing complete is saved as {name!r} in {self.root}")

    @contextmanager
    def publish(self, name: str, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version_number = self.version(name) + 1 if version is None else version
        version_dir = (
            f"{self.root}/{name}/{version_number:010d}-{uuid.uuid4().hex[:12]}"
        )
        yield version_dir
        files.write_bytes(self.spark, f"{version_dir}/{COMPLETION_MARKER}", b"")
        self.published.append(f"{self.root}/{name}")
        log.info("Saved %s to %s", name, version_dir)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Write a new version of a table and return a DataFrame that reads from it."""
        with self.publish(name, version) as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir)
            files.write_bytes(
                self.spark, f"{version_dir}/{SCHEMA_FILE}", df.schema.json().encode()
            )
        return self.read_folder(version_dir)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.read_folder(self.location(name))

    def read_folder(self, version_dir: str) -> DataFrame:
        """Read a specific version of a table. Partition columns come last."""
        schema = StructType.fromJson(
            json.loads(files.read_bytes(self.spark, f"{version_dir}/{SCHEMA_FILE}"))
        )
        return self.spark.read.schema(schema).parquet(version_dir)

    def write_record(self, name: str, record: dict) -> None:
        """Write a new version of a small JSON document."""
        with self.publish(name) as version_dir:
            files.write_bytes(
                self.spark, f"{version_dir}/record.json", json.dumps(record).encode()
            )

    def read_record(self, name: str) -> dict:
        """Read the current version of a JSON document."""
        return json.loads(
            files.read_bytes(self.spark, f"{self.location(name)}/record.json")
        )

    def write_arrays(self, name: str, **arrays: np.ndarray) -> None:
        """Write a new version of a model's parameter arrays."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        with self.publish(name) as version_dir:
            files.write_bytes(
                self.spark, f"{version_dir}/arrays.npz", buffer.getvalue()
            )

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Read the current version of a model's parameter arrays."""
        content = files.read_bytes(self.spark, f"{self.location(name)}/arrays.npz")
        return dict(np.load(io.BytesIO(content)))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save a job's secondary output as the table ``reports/<name>``."""
        return self.write(f"reports/{name}", df)

    def report_figures(self, name: str, **metrics: object) -> None:
        """Log metrics and save them as the record ``reports/<name>``."""
        log.info("%s: %s", name, metrics)
        self.write_record(f"reports/{name}", metrics)
