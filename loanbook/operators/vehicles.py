"""Collateral vehicles: attribute pivot, stable vehicle ids and make/model recognition.

Item attributes are entity-attribute-value rows. They are pivoted with one conditional
aggregate per item (combined map-side, so an item with many values is cheap), never with one
join per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.text import collapse_ws, non_blank, strip_ws
from loanbook.operators.chains import DEFAULT_CAP, chain_walks
from loanbook.operators.current import current_contracts, current_table, latest_per_key
from loanbook.sources.tables import Tables

# Attribute field ids on pledged items: make-and-model text, VIN and registration plate.
FIELD_MODEL_TEXT = 10
FIELD_VIN = 12
FIELD_PLATE = 15


def _attribute_values(tables: Tables) -> DataFrame:
    """Model text, VIN and plate per item that has any of them: the non-blank current value with the greatest id."""
    values = current_table(tables, "raw_custom_fields_values", ["id_field", "id_obj", "field_value"]).where(
        F.col("id_field").isin(FIELD_MODEL_TEXT, FIELD_VIN, FIELD_PLATE) & non_blank(F.col("field_value"))
    )

    def pick(field: int) -> Column:
        return F.max_by(F.col("field_value"), F.when(F.col("id_field") == field, F.col("id")))

    return values.groupBy("id_obj").agg(
        pick(FIELD_MODEL_TEXT).alias("model_text"),
        pick(FIELD_VIN).alias("vin"),
        pick(FIELD_PLATE).alias("plate"),
    )


def _with_attributes(items: DataFrame, tables: Tables) -> DataFrame:
    return items.join(_attribute_values(tables), F.col("subject_id") == F.col("id_obj"), "left").select(
        "subject_id", "contract_id", "model_text", "vin", "plate", F.lit(None).cast("bigint").alias("vehicle_year")
    )


def vehicle_attributes(tables: Tables) -> DataFrame:
    """One row per current item: ``subject_id, contract_id, model_text, vin, plate, vehicle_year``.

    Per field, the non-blank current value with the greatest value id wins, as stored.
    """
    items = current_table(tables, "raw_subjects", ["id_contract"])
    return _with_attributes(items.select(F.col("id").alias("subject_id"), F.col("id_contract").alias("contract_id")), tables)


def loan_items(tables: Tables) -> DataFrame:
    """Each loan's pledged item (its current item with the smallest id) with its attributes."""
    items = current_table(tables, "raw_subjects", ["id_contract"]).where(F.col("id_contract").isNotNull())
    first = items.groupBy(F.col("id_contract").alias("contract_id")).agg(F.min("id").alias("subject_id"))
    return _with_attributes(first, tables)


def normalise_id(c: Column) -> Column:
    """Upper-case with white space and hyphens removed; NULL when nothing is left."""
    cleaned = F.regexp_replace(F.upper(c), r"[\s\x{00A0}\x{FEFF}\-]", "")
    return F.when(cleaned != "", cleaned)


def vehicle_identity(tables: Tables, cap: int = DEFAULT_CAP) -> DataFrame:
    """Stable vehicle id per current loan: the VIN, else a plate surrogate dated by the chain root,
    else the chain root's own id. On chains longer than ``cap`` the root is the last loan walked to,
    not the very first one."""
    contracts = current_contracts(tables, ["id_prev_contract", "contract_date"])
    walks = chain_walks(contracts, cap).select("contract_id", "root_id")
    root_dates = contracts.select(F.col("contract_id").alias("root_id"), F.col("contract_date").alias("_root_date"))
    items = loan_items(tables).select(
        "contract_id", normalise_id(F.col("vin")).alias("vin_norm"), normalise_id(F.col("plate")).alias("plate_norm")
    )
    own = (
        walks.join(root_dates, "root_id", "left")
        .join(items, "contract_id", "left")
        .withColumn(
            "own_id",
            F.coalesce(
                F.col("vin_norm"),
                F.concat(F.lit("VEH-"), F.date_format("_root_date", "yyyyMMdd"), F.lit("-"), F.col("plate_norm")),
            ),
        )
    )
    root_own = own.select(F.col("contract_id").alias("root_id"), F.col("own_id").alias("_root_own"))
    return own.join(root_own, "root_id", "left").select(
        "contract_id",
        "root_id",
        "vin_norm",
        "plate_norm",
        F.coalesce(F.col("own_id"), F.col("_root_own")).alias("vehicle_id"),
    )


def make_dictionary(makes: DataFrame) -> DataFrame:
    """Listed makes keyed for matching: ``(first_word, make_key, make)``.

    ``make_key`` is the lower-cased, white-space-collapsed make; spellings differing only in
    case collapse to the smallest in byte order.
    """
    keyed = makes.select(F.col("make")).where(F.col("make").isNotNull()).withColumn(
        "make_key", F.lower(collapse_ws(F.col("make")))
    ).where(F.col("make_key") != "")
    return keyed.groupBy("make_key").agg(F.min("make").alias("make")).withColumn(
        "first_word", F.substring_index("make_key", " ", 1)
    )


def alias_dictionary(makes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listed makes and the aliases that stand for them, keyed as by :func:`make_dictionary`, with ``via_alias``.

    Of entries with the same alias the one entered last (greatest ``alias_id``) counts. It is left out if its make is not
    listed, or if the alias is itself a listed make. Spellings are compared without case and extra white space.
    """
    listed = make_dictionary(makes)
    key = lambda name: F.lower(collapse_ws(F.col(name)))
    latest = latest_per_key(
        aliases.select(key("alias").alias("alias_key"), key("make").alias("make_key"), "alias_id"), "alias_key", "alias_id"
    ).where("alias_key <> ''")
    own = listed.select(F.col("make_key").alias("alias_key"))
    named = latest.join(listed.select("make_key", "make"), "make_key").join(own, "alias_key", "left_anti").select(
        F.col("alias_key").alias("make_key"), "make", F.substring_index("alias_key", " ", 1).alias("first_word")
    )
    return listed.withColumn("via_alias", F.lit(False)).unionByName(named.withColumn("via_alias", F.lit(True)))


def match_makes(items: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``items`` with ``make``, ``model``, ``outcome`` and ``via_alias`` from their free ``model_text``.

    The text (trimmed, inner white space collapsed) parses when it equals a spelling of ``dictionary`` or starts with one
    followed by a space; the longest such spelling wins. Spellings are looked up by the text's first word, so the cost is
    linear in the items. Outcomes: 'parsed', 'unparsed', 'empty'.
    """
    text = collapse_ws(F.col("model_text"))
    items = items.withColumns({"_text": text, "_first": F.substring_index(F.lower(text), " ", 1)})
    longest_first = F.struct((-F.length("make_key")).alias("order"), "make_key", "make", "via_alias")
    spellings = dictionary.groupBy(F.col("first_word").alias("_first")).agg(
        F.sort_array(F.collect_list(longest_first)).alias("_makes")
    )
    key = F.lower(F.col("_text"))
    fits = F.filter("_makes", lambda m: (key == m["make_key"]) | key.startswith(F.concat(m["make_key"], F.lit(" "))))
    joined = items.join(spellings, "_first", "left").withColumn("_m", F.get(fits, 0))
    remainder = strip_ws(F.expr("substring(_text, length(_m.make_key) + 1)"))
    empty = F.col("_text").isNull() | (F.col("_text") == "")
    parsed = F.col("_m").isNotNull() & ~empty
    return joined.select(
        *[c for c in items.columns if c not in ("_text", "_first")],
        F.when(parsed, F.col("_m.make")).alias("make"),
        F.when(parsed & (remainder != ""), remainder).alias("model"),
        F.when(empty, F.lit("empty")).when(parsed, F.lit("parsed")).otherwise(F.lit("unparsed")).alias("outcome"),
        F.coalesce(parsed & F.col("_m.via_alias"), F.lit(False)).alias("via_alias"),
    )


def with_make_model(items: DataFrame, makes: DataFrame) -> DataFrame:
    """``items`` with ``make``, ``model`` and ``outcome``, recognised by the listed makes alone; see :func:`match_makes`."""
    return match_makes(items, make_dictionary(makes).withColumn("via_alias", F.lit(False))).drop("via_alias")


def recognise_makes(attributes: DataFrame, makes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per item, its make and model, recognised by the listed makes and by aliases for them."""
    return match_makes(attributes.select("subject_id", "model_text"), alias_dictionary(makes, aliases)).drop("model_text")


def split_make_model(attributes: DataFrame, makes: DataFrame) -> DataFrame:
    """Per item, its recognised make and the remaining model; see :func:`with_make_model`."""
    return with_make_model(attributes.select("subject_id", "model_text"), makes).drop("model_text")


def loan_make_model(tables: Tables, makes: DataFrame) -> DataFrame:
    """Per loan with an item: the item's id, attributes, make and model."""
    return with_make_model(loan_items(tables), makes)
