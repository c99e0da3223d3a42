"""Parsing the three message topics captured from the bus.

Records arrive as JSON strings. Each topic has a declared schema; a record is
bad when its value is missing, is not a JSON object, or a declared field has
the wrong JSON type. Bad records are set aside with their coordinates rather
than failing the job. A redelivered record repeats its (topic, partition,
offset), so records are deduplicated on those coordinates first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import epoch_to_ts, tick_of_epoch

TELEMETRY_TOPIC = "cars_real"
PRICE_TOPIC = "energy_data"
COMMAND_TOPIC = "charging_commands"
STATUS_TYPE = "RESERVATION_STATUS"

TELEMETRY_SCHEMA = (
    "id string, `group` string, current_soc double, current_battery_kwh double, priority int, "
    "plugged_in boolean, in_transit boolean, x double, y double, target_x double, target_y double, "
    "timestamp double"
)

PROFILE = "map<string, struct<peak_count: bigint, total_count: bigint>>"

PRICE_SCHEMA = (
    "type string, interval_idx int, sim_hour int, timestamp double, current_price double, "
    "active_chargers int, total_chargers int, "
    f"hourly_profile {PROFILE}, "
    "reservation_counts_per_station map<string, map<string, int>>, "
    "stations map<string, struct<current_price: double, instant_price: double, hist_price: double, "
    "peak_freq: double, compound_boost: boolean, price_state: string, active_chargers: int, "
    f"capacity: int, base_price: double, hourly_profile: {PROFILE}>>"
)

GROUP_METRICS = (
    "map<string, struct<charge_count: int, emergency_count: int, avg_cost_eur: double, "
    "avg_soc: double, car_count: int>>"
)

AGENT_STATS = (
    "struct<epsilon: double, steps: bigint, reward_history: array<double>, agent_count: int, "
    "per_car: map<string, struct<epsilon: double, steps: bigint, last_reward: double, avg_reward: double>>>"
)

COMMAND_TOPIC_SCHEMA = (
    "type string, car_id string, `group` string, action string, station_id string, "
    "station_x double, station_y double, timestamp double, interval_idx int, day_of_week int, "
    "reason string, power_kw double, charging_price double, reserved boolean, "
    "reserved_slots array<int>, new_soc double, "
    "stations map<string, struct<reservation_counts: map<string, int>, projected_prices: array<double>, "
    "capacity: int, base_price: double>>, "
    "reservation_counts_per_station map<string, map<string, int>>, "
    "reservation_counts map<string, int>, projected_prices array<double>, "
    f"group_metrics {GROUP_METRICS}, q_agent_stats {AGENT_STATS}"
)

# Top-level fields that must be JSON strings (or null) on each topic.
STRING_FIELDS = {
    TELEMETRY_TOPIC: ("id", "group"),
    PRICE_TOPIC: ("type",),
    COMMAND_TOPIC: ("type", "car_id", "group", "action", "station_id", "reason"),
}

SCHEMAS = {
    TELEMETRY_TOPIC: TELEMETRY_SCHEMA,
    PRICE_TOPIC: PRICE_SCHEMA,
    COMMAND_TOPIC: COMMAND_TOPIC_SCHEMA,
}

CORRUPT = "_corrupt_record"


def topic_records(bus: DataFrame, topic: str) -> DataFrame:
    """Distinct records of one topic: redeliveries share partition and offset."""
    return (bus.filter(F.col("topic") == topic)
            .select("topic", "kpartition", "koffset", "kts", "kkey", "value")
            .dropDuplicates(["kpartition", "koffset"]))


def _mistyped_string(fields) -> F.Column:
    names = "|".join(fields)
    return F.col("value").rlike(r'"(' + names + r')"\s*:\s*[-0-9tf\[{]')


def is_single_value(value) -> F.Column:
    """True when the text is one JSON value with nothing after it.

    The parser stops at the end of the first value; inside brackets, whatever
    follows makes the text invalid or the array longer.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def parse_topic(records: DataFrame, topic: str) -> DataFrame:
    """Parse ``value`` with the topic's schema; adds ``rec`` and ``is_bad``."""
    schema = SCHEMAS[topic] + f", {CORRUPT} string"
    parsed = records.withColumn(
        "rec", F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                                        "allowNonNumericNumbers": "false"}))
    bad = (F.col("value").isNull() | (F.trim(F.col("value")) == "") | F.col("rec").isNull()
           | F.col(f"rec.{CORRUPT}").isNotNull()
           | ~is_single_value(F.col("value")) | _mistyped_string(STRING_FIELDS[topic]))
    return parsed.withColumn("is_bad", F.coalesce(bad, F.lit(True)))


def good_records(bus: DataFrame, topic: str) -> DataFrame:
    return parse_topic(topic_records(bus, topic), topic).filter(~F.col("is_bad"))


def quarantine(bus: DataFrame, topic: str) -> DataFrame:
    """Bad records with their coordinates and raw value."""
    return (parse_topic(topic_records(bus, topic), topic).filter(F.col("is_bad"))
            .select("topic", "kpartition", "koffset", "kts", "kkey", "value"))


# ---------------------------------------------------------------- telemetry

def telemetry_rows(bus: DataFrame) -> DataFrame:
    """Typed telemetry from ``cars_real`` with the dispatcher's defaults."""
    r = good_records(bus, TELEMETRY_TOPIC)
    return (r.filter(F.col("rec.id").isNotNull() & (F.col("rec.id") != ""))
            .select(
                "kpartition", "koffset",
                F.col("rec.id").alias("car_id"),
                F.coalesce(F.col("rec.group"), F.lit("heuristic")).alias("car_group"),
                F.coalesce(F.col("rec.current_soc"), F.lit(1.0)).alias("current_soc"),
                F.coalesce(F.col("rec.current_battery_kwh"), F.lit(60.0)).alias("current_battery_kwh"),
                F.col("rec.priority").alias("priority"),
                F.col("rec.plugged_in").alias("plugged_in"),
                F.col("rec.in_transit").alias("in_transit"),
                F.coalesce(F.col("rec.x"), F.lit(5.0)).alias("x"),
                F.coalesce(F.col("rec.y"), F.lit(5.0)).alias("y"),
                F.col("rec.target_x").alias("target_x"),
                F.col("rec.target_y").alias("target_y"),
                epoch_to_ts(F.col("rec.timestamp")).alias("ts"),
                "kts"))


# -------------------------------------------------------------------- prices

PRICE_COLUMNS = ("current_price", "instant_price", "hist_price", "peak_freq", "compound_boost",
                 "price_state", "active_chargers", "capacity", "base_price")


def price_rows(bus: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One price row per good ``energy_data`` record and priced station.

    A record whose station map is absent or empty falls back to its top-level
    price, attributed to the zone's first station.
    """
    r = (good_records(bus, PRICE_TOPIC)
         .select("kpartition", "koffset", "kts",
                 F.expr("try_cast(kkey as bigint)").alias("zone_id"),
                 tick_of_epoch(F.col("rec.timestamp"), cfg).alias("tick"),
                 epoch_to_ts(F.col("rec.timestamp")).alias("price_ts"),
                 F.col("rec.interval_idx").alias("interval_idx"),
                 F.col("rec.current_price").alias("top_price"),
                 F.col("rec.stations").alias("stations")))
    per_station = (r.select("kpartition", "koffset", "kts", "zone_id", "tick", "price_ts", "interval_idx",
                            F.explode("stations").alias("station_id", "e"))
                   .filter(F.col("e.current_price").isNotNull())
                   .select("kpartition", "koffset", "kts", "zone_id", "tick", "price_ts", "interval_idx", "station_id",
                           *[F.col(f"e.{c}").alias(c) for c in PRICE_COLUMNS]))
    first = (stations.filter(F.col("station_ord") == cfg.default_station_ord)
             .select("zone_id", F.col("station_id").alias("default_station")))
    fallback = (r.filter(((F.col("stations").isNull()) | (F.size("stations") == 0))
                         & F.col("top_price").isNotNull())
                .join(first, "zone_id")
                .select("kpartition", "koffset", "kts", "zone_id", "tick", "price_ts", "interval_idx",
                        F.col("default_station").alias("station_id"),
                        F.col("top_price").alias("current_price"),
                        *[F.lit(None).cast(t).alias(c) for c, t in (
                            ("instant_price", "double"), ("hist_price", "double"), ("peak_freq", "double"),
                            ("compound_boost", "boolean"), ("price_state", "string"),
                            ("active_chargers", "int"), ("capacity", "int"), ("base_price", "double"))]))
    return per_station.unionByName(fallback)


def price_messages(bus: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Good ``energy_data`` records, parsed, one row per record."""
    return (good_records(bus, PRICE_TOPIC)
            .select("kpartition", "koffset", "kts", "kkey",
                    F.expr("try_cast(kkey as bigint)").alias("zone_id"),
                    tick_of_epoch(F.col("rec.timestamp"), cfg).alias("tick"),
                    "rec"))


# ------------------------------------------------------------------ commands

COMMAND_FIELDS = (
    ("car_id", "car_id"), ("group", "car_group"), ("action", "action"), ("station_id", "station_id"),
    ("station_x", "station_x"), ("station_y", "station_y"),
)
COMMAND_TAIL = ("interval_idx", "day_of_week", "reason", "power_kw", "charging_price", "reserved",
                "reserved_slots", "new_soc")


def command_topic(bus: DataFrame) -> DataFrame:
    return good_records(bus, COMMAND_TOPIC)


def command_rows(bus: DataFrame) -> DataFrame:
    """Charging command rows of the command topic, fields as sent."""
    r = command_topic(bus).filter(F.coalesce(F.col("rec.type"), F.lit("")) != STATUS_TYPE)
    return r.select("kpartition", "koffset",
                    *[F.col(f"rec.{src}").alias(dst) for src, dst in COMMAND_FIELDS],
                    epoch_to_ts(F.col("rec.timestamp")).alias("ts"),
                    *[F.col(f"rec.{c}").alias(c) for c in COMMAND_TAIL])


def status_records(bus: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Reservation status records of the command topic, one row per record."""
    r = command_topic(bus).filter(F.col("rec.type") == STATUS_TYPE)
    return r.select("kpartition", "koffset", "kts", "kkey",
                    F.col("rec.interval_idx").alias("interval_idx"),
                    tick_of_epoch(F.col("rec.timestamp"), cfg).alias("tick"),
                    "rec")


def is_json_object(value) -> F.Column:
    """True when the text parses as a JSON object (any field types)."""
    return F.from_json(value, "map<string, string>").isNotNull() & ~F.trim(value).startswith("[") & is_single_value(value)


def topic_health(bus: DataFrame) -> DataFrame:
    """Delivered rows, distinct records and unparseable records per topic.

    A record is unparseable when its value is not a JSON object; field types
    are not checked here. Copies of a record are folded in one aggregation,
    then the per-topic totals are summed.
    """
    per_record = (bus.groupBy("topic", "kpartition", "koffset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")))
    return (per_record.groupBy("topic")
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_records"),
                 F.count_if(~F.coalesce(is_json_object(F.col("value")), F.lit(False))).alias("n_bad")))


def tagged_union(prices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Both dispatcher inputs as one frame, tagged ``PRICE`` or ``CAR`` and keyed by zone.

    Columns the other side lacks are null, so one keyed stream or batch can
    carry price rows and telemetry rows in arrival order.
    """
    p = prices.withColumn("source", F.lit("PRICE"))
    t = telemetry.withColumn("source", F.lit("CAR"))
    return p.unionByName(t, allowMissingColumns=True)
