"""Current rows of a table that just got a full load."""

import datetime as dt

from loanbook.operators import current

LOAD = dt.datetime(2027, 1, 1, 9, 5, tzinfo=dt.timezone.utc)


def test_only_keys_that_the_load_does_not_settle_are_compared(spark, monkeypatch):
    hours = [(1, -48, "old"), (1, 0, "new"), (2, -48, "old"), (2, -24, "vanished"), (3, 0, "copy"), (3, 0, "copy"),
             (4, 0, "landed"), (4, 1, "later"), (5, 0, "first seen"), (None, 0, "no key"), (None, -24, "no key")]
    rows = [(note, key, LOAD + dt.timedelta(hours=h)) for key, h, note in hours]
    table = spark.createDataFrame(rows, "note string, id long, loaded_at timestamp")
    expected = current.latest_per_key(table, "id")
    compared, plain = [], current.latest_per_key

    def watched(df, *rest):
        compared.extend(r["id"] for r in df.collect())
        return plain(df, *rest)

    monkeypatch.setattr(current, "latest_per_key", watched)
    found = current.latest_after_load(table, "id", LOAD)
    assert found.columns == expected.columns
    assert sorted(found.collect()) == sorted(expected.collect())
    assert {r["id"]: r["note"] for r in found.collect()} == {1: "new", 2: "vanished", 3: "copy", 4: "later", 5: "first seen"}
    assert sorted(compared) == [2, 2, 3, 3, 4, 4]
