import random
import statistics
from loanbook.operators.vehicles import split_make_model


def test_make_model_split(spark):
    # Free texts and makes are made up for the test.
    items = spark.createDataFrame(
        [
            (1, "  Ferris  Motor  Atlas Pro "),
            (2, "ferris motor"),
            (3, "Ferris Atlas"),
            (4, "Corvanna C3"),
            (5, "   "),
            (6, None),
            (7, "CORVANA c3"),
            (8, "Corvanax C3"),
        ],
        "subject_id bigint, model_text string",
    )
    makes = spark.createDataFrame([("Ferris Motor",), ("ferris motor",), ("Ferris",), ("Corvana",)], "make string")
    got = {r["subject_id"]: (r["make"], r["model"], r["outcome"]) for r in split_make_model(items, makes).collect()}
    assert got == {
        1: ("Ferris Motor", "Atlas Pro", "parsed"),
        2: ("Ferris Motor", None, "parsed"),
        3: ("Ferris", "Atlas", "parsed"),
        4: (None, None, "unparsed"),
        5: (None, None, "empty"),
        6: (None, None, "empty"),
        7: ("Corvana", "c3", "parsed"),
        8: (None, None, "unparsed"),
    }
