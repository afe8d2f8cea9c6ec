"""Catalog jobs over the uploaded sheets, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import catalog
from loanbook.plans.common import DEFAULT_UPLOAD
from loanbook.sources import catalog_files
from loanbook.sources.tables import Tables


def merged_catalog(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    return catalog.merge_catalog(Tables(spark, root).catalog_sheet, upload)


def catalog_import(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """The merged vehicle catalog: synthetic defaults overlaid by a client upload."""
    return merged_catalog(spark, root, upload).select(*catalog.CATALOG_COLUMNS)


def import_catalog(spark: SparkSession, root: str, target: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """Write the merged catalog to ``<target>/vehicle_catalog`` and the upload's refused lines, each with its reason, to
    ``<target>/refused_lines``; returns the stored catalog.

    An upload with a wrong header or without an accepted line changes nothing: the catalog is then that of the defaults,
    and the refusals say why."""
    catalog_rejections(spark, root, upload).write.mode("overwrite").parquet(f"{target}/refused_lines")
    catalog_import(spark, root, upload).write.mode("overwrite").parquet(f"{target}/vehicle_catalog")
    return spark.read.parquet(f"{target}/vehicle_catalog")


def catalog_rejections(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """Lines of an upload that the import refuses, with line number and reason."""
    return catalog.catalog_rejections(Tables(spark, root).catalog_sheet, upload)


def catalog_cell_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity, LTV and price parsed from every data line of every upload."""
    return catalog.catalog_cell_parsing(Tables(spark, root).catalog_sheet)


def list_catalog(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """The merged catalog for display."""
    return catalog.list_catalog(merged_catalog(spark, root, upload))


def catalog_summary(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """Catalog totals per class and source, with a synthetic-entry warning."""
    return catalog.catalog_summary(merged_catalog(spark, root, upload))


def import_csv_sheets(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read the CSV sheets in ``folder``: their lines go to ``<target>/lines``, and each file with a wrong header to
    ``<target>/refused_files`` with the header expected and the one found. Returns the stored lines."""
    records = catalog_files.read_catalog_files(spark, folder)
    catalog_files.refused_files(records).write.mode("overwrite").parquet(f"{target}/refused_files")
    catalog_files.accepted_lines(records).write.mode("overwrite").parquet(f"{target}/lines")
    return spark.read.parquet(f"{target}/lines")
