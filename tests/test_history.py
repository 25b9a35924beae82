"""History of a master table over exports that land in turn (all rows made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from supplyspark.plans import history
from supplyspark.schemas import SILVER

ITEMS = SILVER["silver_items"]
APRIL, MAY, JUNE = (dt.date(2025, month, 1) for month in range(4, 7))
BOLT, DEAR_BOLT = ("A", "Bolt", "Spares", "EA", D("1.00")), ("A", "Bolt", "Spares", "EA", D("1.10"))
BOX, NAMELESS = ("B", "Box", "Packaging", "EA", D("2.00")), ("C", None, None, None, None)


def land(spark, folder, day, *items):
    return history.land_export(spark.createDataFrame(items, ITEMS), folder, day)


def stored(spark, folder):
    return sorted((tuple(r) for r in history.versions(spark, folder, ITEMS).collect()), key=repr)


def test_versions_are_kept_with_the_days_between_which_they_were_valid(spark, scratch):
    assert land(spark, scratch, APRIL, BOLT, BOX, BOX, NAMELESS)
    assert land(spark, scratch, MAY, DEAR_BOLT, NAMELESS)
    assert land(spark, scratch, JUNE, DEAR_BOLT, BOX, NAMELESS)
    wanted = sorted([(*BOLT, APRIL, MAY), (*DEAR_BOLT, MAY, None), (*BOX, APRIL, MAY), (*BOX, JUNE, None), (*NAMELESS, APRIL, None)], key=repr)
    assert stored(spark, scratch) == wanted
    assert not land(spark, scratch, JUNE, NAMELESS, BOX, DEAR_BOLT)
    assert stored(spark, scratch) == wanted


def test_an_empty_export_closes_all_versions(spark, scratch):
    land(spark, scratch, APRIL)
    land(spark, scratch, MAY, BOLT)
    land(spark, scratch, JUNE)
    assert stored(spark, scratch) == [(*BOLT, MAY, JUNE)]


def test_exports_out_of_turn_are_refused(spark, scratch):
    land(spark, scratch, JUNE, BOLT)
    with pytest.raises(ValueError, match="landed after"):
        land(spark, scratch, MAY, BOX)
    with pytest.raises(ValueError, match="another export"):
        land(spark, scratch, JUNE, BOX)
    assert stored(spark, scratch) == [(*BOLT, JUNE, None)]
