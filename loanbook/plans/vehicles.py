"""Collateral vehicle jobs, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import catalog, vehicles
from loanbook.operators.chains import DEFAULT_CAP
from loanbook.plans.common import DEFAULT_UPLOAD
from loanbook.sources.tables import Tables


def vehicle_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Model text, VIN and plate per pledged item."""
    return vehicles.vehicle_attributes(Tables(spark, root))


def vehicle_identity(spark: SparkSession, root: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Stable vehicle id per loan."""
    return vehicles.vehicle_identity(Tables(spark, root), cap)


def split_make_model(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """Recognised make and remaining model per item, against the merged catalog's makes."""
    tables = Tables(spark, root)
    makes = catalog.merge_catalog(tables.catalog_sheet, upload).select("make")
    return vehicles.split_make_model(vehicles.vehicle_attributes(tables), makes)


def vehicle_identity_aliases(spark: SparkSession, root: str, upload: str = DEFAULT_UPLOAD) -> DataFrame:
    """Recognised make and remaining model per item, misspelt and foreign spellings of a make included."""
    tables = Tables(spark, root)
    makes = catalog.settle(catalog.merge_catalog(tables.catalog_sheet, upload).select("make"))
    return vehicles.recognise_makes(vehicles.vehicle_attributes(tables), makes, tables.make_aliases)
