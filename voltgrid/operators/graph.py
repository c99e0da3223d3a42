"""The fleet as a typed property graph: vertex and edge tables.

Vertices are cars, stations and station slots; edges are car-to-station
travel, station-to-slot booking state and car-to-slot reservations. Every
query on the graph is one or two hops, so the tables are plain DataFrames and
the hops are joins. Properties travel as a JSON object per element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import soc_or_full
from voltgrid.operators import board, routing

GRAPH_COLUMNS = ("element", "kind", "id", "src", "dst", "zone_id", "properties")


def _element(df: DataFrame, element: str, kind: str, id_col, src, dst, props) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.select(F.lit(element).alias("element"), F.lit(kind).alias("kind"),
                     (id_col if id_col is not None else none).alias("id"),
                     (src if src is not None else none).alias("src"),
                     (dst if dst is not None else none).alias("dst"),
                     F.col("zone_id"), F.to_json(F.struct(*props)).alias("properties"))


def slot_vertex_id(station, slot):
    return F.concat_ws(":", station, slot.cast("string"))


def fleet_graph(vehicles: DataFrame, stations: DataFrame, reservations: DataFrame, plans: DataFrame,
                slot: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Vertex and edge rows of the fleet graph at ``slot`` (future slots only)."""
    grid = board.slot_price_grid(stations, reservations, cfg).filter(F.col("slot") >= slot)
    cars = _element(vehicles, "vertex", "car", F.col("car_id"), None, None,
                    [soc_or_full("current_soc").alias("soc"), F.coalesce("car_group", F.lit("heuristic")).alias("group"),
                     "x", "y", "plugged_in"])
    sts = _element(stations, "vertex", "station", F.col("station_id"), None, None,
                   ["station_ord", "x", "y", "base_price", "capacity"])
    slots = _element(grid, "vertex", "slot", slot_vertex_id(F.col("station_id"), F.col("slot")), None, None,
                     ["slot", "reservation_count", "projected_price", "is_full"])
    edges = routing.travel_edges(vehicles, stations, cfg)
    travel = _element(edges, "edge", "travels_to", None, F.col("car_id"), F.col("station_id"),
                      ["distance_km", "travel_cost_eur"])
    has_slot = _element(grid, "edge", "has_slot", None, F.col("station_id"),
                        slot_vertex_id(F.col("station_id"), F.col("slot")),
                        ["reservation_count", "projected_price", "is_full"])
    held = (plans.join(vehicles.select("car_id"), "car_id", "left_semi")
            .select("car_id", "zone_id", "station_id", F.explode(F.array_distinct("reserved_slots")).alias("slot"))
            .filter(F.col("slot") >= slot))
    reserved = _element(held, "edge", "reserved", None, F.col("car_id"),
                        slot_vertex_id(F.col("station_id"), F.col("slot")), ["slot"])
    out = cars
    for part in (sts, slots, travel, has_slot, reserved):
        out = out.unionByName(part)
    return out


def export_graph(graph: DataFrame, path: str) -> None:
    """Write the vertex and edge tables as JSON lines under ``path``/vertices and ``path``/edges."""
    for element, folder in (("vertex", "vertices"), ("edge", "edges")):
        (graph.filter(F.col("element") == element).drop("element")
         .write.mode("overwrite").json(f"{path.rstrip('/')}/{folder}"))
