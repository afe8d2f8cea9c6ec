"""Where tables live and how they are keyed.

A table root is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a directory of part files). Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven raw tables landed from the lending system, with the source key of each.
RAW_TABLE_KEYS: dict[str, str] = {
    "raw_contracts": "contract_id",
    "raw_contract_states": "state_id",
    "raw_contracts_terms": "id_term",
    "raw_subjects": "id",
    "raw_custom_fields_values": "id",
    "raw_dir_custom_fields": "id",
    "raw_operations": "op_id",
}

# Source (upper-case) table name of each raw table.
RAW_TO_SOURCE: dict[str, str] = {
    "raw_contracts": "CONTRACTS",
    "raw_contract_states": "CONTRACT_STATES",
    "raw_contracts_terms": "CONTRACTS_TERMS",
    "raw_subjects": "SUBJECTS",
    "raw_custom_fields_values": "CUSTOM_FIELDS_VALUES",
    "raw_dir_custom_fields": "DIR_CUSTOM_FIELDS",
    "raw_operations": "OPERATIONS",
}

LINEAGE_COLUMNS = ("loaded_at", "source_blob")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).raw_contracts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given by name."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **tables}
        return other
