"""Makes recognised through a dictionary of aliases."""

import pytest

from loanbook.operators.vehicles import recognise_makes, split_make_model
from loanbook.plans import vehicles as jobs


def test_aliases_in_any_script_and_case(spark):
    makes = spark.createDataFrame([("Mercedes-Benz",), ("Land Rover",), ("Lada",), ("Kia",)], "make string")
    aliases = spark.createDataFrame(
        [
            (1, "Мерседес", "mercedes-benz"), (2, "лада ", "Kia"), (3, " ЛАДА", "LADA"),  # entered again and corrected
            (4, "lend  rover", "Land Rover"), (5, "kia", "Lada"),  # a listed make is no alias
            (6, "volga", "GAZ"),  # not in the catalog
            (7, "Мерседес бенц", "Mercedes-Benz"),
        ],
        "alias_id long, alias string, make string",
    )
    texts = ["МЕРСЕДЕС  E200", "Лада Vesta", "Lend Rover", "KIA Rio", "volga 3110", "  ", None, "мерседес БЕНЦ", "ladavesta"]
    items = spark.createDataFrame(list(enumerate(texts)), "subject_id long, model_text string")
    found = {r.subject_id: tuple(r)[1:] for r in recognise_makes(items, makes, aliases).collect()}
    assert found == {
        0: ("Mercedes-Benz", "E200", "parsed", True),
        1: ("Lada", "Vesta", "parsed", True),
        2: ("Land Rover", None, "parsed", True),
        3: ("Kia", "Rio", "parsed", False),
        4: (None, None, "unparsed", False),
        5: (None, None, "empty", False),
        6: (None, None, "empty", False),
        7: ("Mercedes-Benz", None, "parsed", True),
        8: (None, None, "unparsed", False),
    }
    plain = split_make_model(items, makes)
    assert plain.exceptAll(recognise_makes(items, makes, aliases.limit(0)).drop("via_alias")).count() == 0


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_whatever_parsed_without_aliases_still_does(spark, table_set, request):
    root = request.getfixturevalue(table_set)
    before = jobs.split_make_model(spark, root).where("outcome = 'parsed'")
    after = jobs.vehicle_identity_aliases(spark, root)
    parsed = after.where("outcome = 'parsed'").select("subject_id")
    assert before.join(parsed, "subject_id", "left_anti").count() == 0
    assert after.where("via_alias").count() > 0
