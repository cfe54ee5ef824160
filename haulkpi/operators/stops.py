"""Places where trucks report from again and again, by density clustering on a grid.

Fixes near each other belong together where they are dense, as in DBSCAN. The cells of
the grid are so small that all fixes in one are near each other. A cell with enough
fixes is thus dense without a look at its neighbours, and belongs to one place as a
whole. Only cells are linked into places, and two cells are linked as soon as a few
chosen fixes of them are near; all their fixes are compared only where these are not. So
a busy site costs little more than a quiet one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.groups import linked_groups, written
from haulkpi.operators.journeys import EARTH_RADIUS_KM, kilometres

OFFICIAL = ("ARRIVED_SITE", "DUMPED", "DELIVERED")
DEGREE_KM = EARTH_RADIUS_KM * math.pi / 180
PARTS = 4  # a cell has up to PARTS * PARTS chosen fixes


def _column_width(row: Column, height: float) -> Column:
    """Degrees of longitude that are as wide as a cell of this row is high, at the row's edge nearer to the equator."""
    edge = F.least(F.abs(row * height), F.abs((row + 1) * height))
    return F.least(height / F.greatest(F.cos(F.radians(edge)), F.lit(1e-6)), F.lit(360.0))


def _reached(spots: DataFrame, near_km: float, height: float) -> DataFrame:
    """One row for each spot and cell that may hold spots near it, as ``at``; also across the date line."""
    reach = near_km / DEGREE_KM
    wide = F.least(F.lit(180.0), 1.001 * reach / F.greatest(F.cos(F.radians(F.abs("latitude") + reach)), F.lit(1e-6)))
    rows = F.sequence(F.floor((F.col("latitude") - reach) / height), F.floor((F.col("latitude") + reach) / height))
    turned = F.filter(F.array(*(F.col("longitude") + turn for turn in (-360.0, 0.0, 360.0))), lambda x: (x + wide >= -180) & (x - wide <= 180))
    width = _column_width(F.col("row"), height)
    columns = F.transform("turned", lambda x: F.sequence(F.floor((x - F.col("wide")) / width), F.floor((x + F.col("wide")) / width)))
    return (spots.withColumns({"wide": wide, "turned": turned}).withColumn("row", F.explode(rows))
            .withColumn("column", F.explode(F.array_distinct(F.flatten(columns))))
            .withColumn("at", F.struct("row", "column")).drop("wide", "row", "turned", "column"))


def _near(asking: DataFrame, spots: DataFrame, near_km: float, height: float) -> DataFrame:
    """Pairs of a spot of ``asking`` and one of ``spots`` (as ``other``) at most ``near_km`` apart, with their ``km``."""
    others = spots.select(F.col("cell").alias("at"), F.struct(*spots.columns).alias("other"))
    here = F.struct("latitude", "longitude")
    # A spot reaches many cells, so that even a small table of spots may be too large to send to every task.
    return _reached(asking, near_km, height).join(others.hint("merge"), "at").withColumn("km", kilometres(here, F.col("other"))).where(F.col("km") <= near_km)


def _cell_links(dense: DataFrame, near_km: float, height: float) -> DataFrame:
    """Pairs of cells ``a`` and ``b`` that have dense spots near each other; every cell is linked to itself."""
    def pairs(spots: DataFrame) -> DataFrame:
        return _near(spots, spots, near_km, height).select(F.col("cell").alias("a"), F.col("other.cell").alias("b")).distinct()

    part = F.struct(*(F.floor(F.col(name) * PARTS / height) for name in ("latitude", "longitude")))
    chosen = dense.groupBy("cell", part.alias("part")).agg(F.min(F.struct("latitude", "longitude")).alias("spot")).select("cell", "spot.*")
    linked = written(pairs(chosen))
    # Cells that are within reach of each other, but whose chosen spots are not near.
    cells = dense.select("cell").distinct()
    open_pairs = (_reached(dense.select("cell", "latitude", "longitude"), near_km, height).select(F.col("cell").alias("a"), F.col("at").alias("b"))
                  .distinct().join(cells.select(F.col("cell").alias("b")), "b", "left_semi").where("a < b").join(linked, ["a", "b"], "left_anti"))
    here = dense.select(F.col("cell").alias("a"), F.struct("latitude", "longitude").alias("here"))
    there = dense.select(F.col("cell").alias("b"), F.struct("latitude", "longitude").alias("there"))
    found = open_pairs.join(here, "a").join(there, "b").where(kilometres(F.col("here"), F.col("there")) <= near_km)
    return linked.union(found.select("a", "b").distinct())


def truck_stop_places(fixes: DataFrame, near_km: float = 1.0, least: int = 3) -> DataFrame:
    """One row per place with its ``fixes``, ``trucks``, mean position, and whether loads are dropped there (``official``).

    A fix with ``least`` fixes at most ``near_km`` away, itself included, is dense. Dense fixes near each other share a
    place, also through others; any other fix joins the place of the nearest dense one, if that is near. ``place_id`` is
    the lowest ``dispatch_event_id`` of the dense fixes. Equal positions are compared once.
    """
    height = 0.7 * near_km / DEGREE_KM  # the diagonal of a cell stays below near_km
    row = F.floor(F.col("latitude") / height)
    cell = F.struct(row.alias("row"), F.floor(F.col("longitude") / _column_width(row, height)).alias("column"))
    official = F.max(F.coalesce(F.col("event_type").isin(*OFFICIAL), F.lit(False)))
    stays = written(fixes.groupBy("latitude", "longitude", "truck_id")
                    .agg(F.count("*").alias("n"), F.min("dispatch_event_id").alias("first"), official.alias("official")))
    spots = stays.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.min("first").alias("first")).withColumn("cell", cell)
    full = spots.groupBy("cell").agg((F.sum("n") >= least).alias("full"))
    spots = written(spots.join(full, "cell"))
    alone = (_near(spots.where("NOT full"), spots, near_km, height).groupBy("latitude", "longitude").agg(F.sum("other.n").alias("around"))
             .where(F.col("around") >= least).select("latitude", "longitude"))
    dense = written(spots.where("full").unionByName(spots.where("NOT full").join(alone, ["latitude", "longitude"], "left_semi")))
    groups = linked_groups(_cell_links(dense, near_km, height)).select(F.col("node").alias("cell"), "group")
    grouped = dense.join(groups, "cell")
    names = grouped.groupBy("group").agg(F.min("first").alias("place_id"))
    placed = written(grouped.join(names, "group").select("latitude", "longitude", "cell", "first", "place_id"))
    loose = spots.where("NOT full").join(placed, ["latitude", "longitude"], "left_anti")
    nearest = F.min(F.struct("km", "other.first", "other.place_id"))["place_id"]
    edge = _near(loose, placed, near_km, height).groupBy("latitude", "longitude").agg(nearest.alias("place_id"))
    every = placed.select("latitude", "longitude", "place_id").union(edge)
    mean = [(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name) for name in ("latitude", "longitude")]
    return (stays.join(every, ["latitude", "longitude"]).groupBy("place_id")
            .agg(F.sum("n").alias("fixes"), F.countDistinct("truck_id").alias("trucks"), *mean, F.max("official").alias("official")))
