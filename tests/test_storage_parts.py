"""Stored tables whose parts are replaced by new versions."""

import pytest

from tickwatch.sources import storage

SCHEMA = "id long, kind string, day string"


def stored(spark, path):
    return sorted(map(tuple, storage.read_parts(spark, path, SCHEMA).select("id", "kind", "day").collect()))


def test_a_part_is_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored(spark, path) == []
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, None, "y")], SCHEMA)
    for day in "xy":
        storage.replace_part(rows.where(rows.day == day), path, "day", day, ("kind",))
    assert stored(spark, path) == [(1, "a", "x"), (2, "b", "x"), (3, None, "y")]
    for _ in range(10):
        storage.replace_part(rows.where("id = 2"), path, "day", "x", ("kind",))
    assert stored(spark, path) == [(2, "b", "x"), (3, None, "y")]
    storage.replace_part(rows.where("id > 9"), path, "day", "x", ("kind",))
    assert stored(spark, path) == [(3, None, "y")]


def test_publishing_leaves_a_folder_that_exists_alone(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("not ours")
    messages = spark.createDataFrame([(1, "A", "{}")], "seq long, key string, value string")
    with pytest.raises(Exception, match="already exists"):
        storage.publish_keyed(messages, str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "not ours"
