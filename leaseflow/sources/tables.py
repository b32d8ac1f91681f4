"""Loading the input tables of one data set."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leaseflow.sources import schemas
from leaseflow.session import prepare


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one table with its fixed schema (Parquet)."""
    return spark.read.schema(schemas.schema_of(table)).parquet(path)


@dataclass(frozen=True)
class RegistryTables:
    """Lazy DataFrames over every input table of one data set.

    Nothing is read until an action runs, and each query only scans the
    columns and row groups it needs.
    """

    registered_legacy: DataFrame
    registered_v4: DataFrame
    registered_v5: DataFrame
    renewed_legacy: DataFrame
    renewed_v5: DataFrame
    controllers: DataFrame
    curated: DataFrame
    prices: DataFrame
    ledger: DataFrame
    snapshot: DataFrame
    transfers: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RegistryTables":
        """Reads ``<data_dir>/<table>.parquet`` for every table."""
        prepare(spark)

        def rd(name: str) -> DataFrame:
            return read_table(spark, os.path.join(data_dir, f"{name}.parquet"), name)

        return cls(
            registered_legacy=rd("registered_legacy"),
            registered_v4=rd("registered_v4"),
            registered_v5=rd("registered_v5"),
            renewed_legacy=rd("renewed_legacy"),
            renewed_v5=rd("renewed_v5"),
            controllers=rd("registrar_controllers"),
            curated=rd("renewed_v4_curated"),
            prices=rd("token_prices"),
            ledger=rd("ledger_entries"),
            snapshot=rd("expiry_snapshot"),
            transfers=rd("name_transfers"),
        )

    def event_tables(self) -> dict[str, DataFrame]:
        """The five raw event tables by name."""
        return {
            "registered_legacy": self.registered_legacy,
            "registered_v4": self.registered_v4,
            "registered_v5": self.registered_v5,
            "renewed_legacy": self.renewed_legacy,
            "renewed_v5": self.renewed_v5,
        }
