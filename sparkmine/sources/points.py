"""Usable 2-D points from the points table and from event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.geometry import is_finite
from sparkmine.functions.parsing import decimal_field
from sparkmine.sources.catalog import bounded_broadcast, planar_sets


def usable_points(points: DataFrame, *more: str) -> DataFrame:
    """One row per point id with finite, non-null coordinates (and any ``more`` columns).

    Rows that share a ``point_id`` are delivery copies, so the id alone
    identifies a point; distinct ids at equal coordinates stay separate points.
    The filter runs before the de-duplication shuffle so rejected rows are never
    moved.
    """
    return (
        points.select("set_id", "point_id", "x", "y", *more)
        .where(is_finite("x") & is_finite("y"))
        .dropDuplicates(["point_id"])
    )


def points_with_settings(points: DataFrame, point_sets: DataFrame, require_threshold: bool = False) -> DataFrame:
    """Usable points of 2-D sets, each row carrying its set's job settings."""
    sets = planar_sets(point_sets)
    if require_threshold:
        sets = sets.where(F.col("dist_threshold").isNotNull())
    return usable_points(points).join(bounded_broadcast(sets), "set_id")


def event_points(events: DataFrame) -> DataFrame:
    """Points of an event log: x = value, y = the JSON field ``k`` of ``props``.

    ``k`` may be a JSON number or numeric text. Rows form a bag: repeated rows
    and repeated event ids are separate points. Rows without two finite
    coordinates are left out.

    The one-element ``explode`` steps pin a value: a plain column would be put into
    every expression that uses it, so the JSON would be parsed eight times a row.
    """
    field = F.explode(F.array(F.get_json_object("props", "$.k"))).alias("field")
    return (
        events.select("event_id", F.col("value").cast("double").alias("x"), "props").where(is_finite("x"))
        .select("event_id", "x", field)
        .select("event_id", "x", F.explode(F.array(decimal_field("field"))).alias("y"))
        .where(F.col("y").isNotNull())
    )
