"""Telemetry and fleet report jobs over a fleet data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import incidents, pricing, reports, rules, telemetry
from voltgrid.session import new_work_dir
from voltgrid.sources import bus, sinks
from voltgrid.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _status(spark, data_dir, cfg=DEFAULT):
    return bus.status_records(_t(spark, data_dir, "bus_messages"), cfg)


def _latest_prices(spark, data_dir, cfg=DEFAULT):
    rows = bus.price_rows(_t(spark, data_dir, "bus_messages"), _t(spark, data_dir, "stations"), cfg)
    return pricing.latest_station_prices(rows)


# ------------------------------------------------------------ telemetry

def latest_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latest_telemetry(_t(spark, data_dir, "telemetry"))


def telemetry_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_quality_report(_t(spark, data_dir, "telemetry"))


def fleet_soc_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.fleet_soc_quantiles(_t(spark, data_dir, "telemetry"))


def distinct_cars_per_zone_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.distinct_cars_per_zone_hour(_t(spark, data_dir, "telemetry"))


def telemetry_gap_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_gap_sessions(_t(spark, data_dir, "telemetry"))


def soc_at_command_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return telemetry.soc_at_command(reports.starts(_t(spark, data_dir, "commands")), _t(spark, data_dir, "telemetry"), cfg)


def vehicle_state_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.vehicle_state_upsert(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "telemetry"))


def zone_daily_report_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.zone_daily_report(_t(spark, data_dir, "telemetry"), _t(spark, data_dir, "commands"), cfg)


# ------------------------------------------------------------ command log

def decision_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decision_labels(_t(spark, data_dir, "commands"))


def command_calendar_tags_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.command_calendar_tags(_t(spark, data_dir, "commands"), cfg)


def command_log_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.command_log_dedup(_t(spark, data_dir, "commands"))


def command_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.command_state(_t(spark, data_dir, "commands"))


def commanded_vehicle_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commanded_vehicle_state(_t(spark, data_dir, "commands"))


def was_charging_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.was_charging_flag(_t(spark, data_dir, "commands"))


def group_tick_metrics_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.group_tick_metrics(_t(spark, data_dir, "commands"), cfg)


def cumulative_group_metrics_job(spark: SparkSession, data_dir: str, since: int | None = None,
                                 cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.cumulative_group_metrics(_status(spark, data_dir, cfg), since)


def station_start_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_start_distribution(_t(spark, data_dir, "commands"))


def group_comparison_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.group_comparison(reports.cumulative_group_metrics(_status(spark, data_dir, cfg)))


def active_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = reports.command_state(_t(spark, data_dir, "commands"))
    return reports.active_by_group(_t(spark, data_dir, "vehicle_state"), state, _t(spark, data_dir, "stations"))


def fleet_status_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    state = reports.command_state(_t(spark, data_dir, "commands"))
    return reports.fleet_status(_t(spark, data_dir, "vehicle_state"), state, cfg)


def status_bands_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.status_bands(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"),
                                _latest_prices(spark, data_dir, cfg))


def charging_sessions_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.charging_sessions(_t(spark, data_dir, "commands"), cfg)


def energy_cost_per_car_day_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.energy_cost_per_car_day(_t(spark, data_dir, "commands"), cfg)


def station_utilization_daily_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.station_utilization_daily(_t(spark, data_dir, "commands"), _t(spark, data_dir, "stations"), cfg=cfg)


def reservation_no_shows_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.reservation_no_shows(_t(spark, data_dir, "plans"), _t(spark, data_dir, "commands"), cfg)


def twin_pair_comparison_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.twin_pair_comparison(_t(spark, data_dir, "commands"), cfg)


def unpack_status_curves_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.unpack_status_curves(_status(spark, data_dir, cfg))


def curve_snapshots_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return reports.curve_snapshots(_status(spark, data_dir, cfg), cfg=cfg)


def telemetry_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows failing validation, one row per failed rule."""
    return telemetry.telemetry_quarantine(_t(spark, data_dir, "telemetry"))


def unmet_demand_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, charging demand refused for lack of a free charger."""
    return reports.unmet_demand_daily(_t(spark, data_dir, "commands"))


def station_session_stats_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per station and day, how many charging sessions began, how long they ran and the energy they took."""
    return reports.station_session_stats(reports.charging_sessions(_t(spark, data_dir, "commands"), cfg))


# ------------------------------------------------------------ judging the dispatcher

def emergency_incidents_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return incidents.emergency_incidents(_t(spark, data_dir, "commands"), cfg)


def dispatch_log_audit_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return incidents.dispatch_log_audit(*[_t(spark, data_dir, t) for t in ("commands", "vehicle_state", "stations")], cfg)


def saturation_report_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return incidents.saturation_report(*[_t(spark, data_dir, t) for t in ("commands", "vehicle_state", "stations")], cfg)


def price_regret_by_group_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    stations = _t(spark, data_dir, "stations")
    feed = pricing.feed_rows(bus.price_rows(_t(spark, data_dir, "bus_messages"), stations, cfg))
    return incidents.price_regret_by_group(_t(spark, data_dir, "commands"), feed, stations, cfg)


def command_topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the command log as records of the command topic, from which its readers can rebuild it, and returns what was written."""
    published = new_work_dir(spark, "published")
    sinks.write_capture(sinks.command_records(_t(spark, data_dir, "commands").distinct()), bus.COMMAND_TOPIC, published)
    return _t(spark, published, "bus_messages").select("kkey", "value")


def driving_energy_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, energy used and energy charged per car and day, to check the consumption that routing assumes."""
    return telemetry.driving_energy_daily(_t(spark, data_dir, "telemetry"))


def command_compliance_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Start and stop commands that each car obeyed by its next report, to find cars that don't obey."""
    return incidents.command_compliance(_t(spark, data_dir, "commands"), _t(spark, data_dir, "telemetry"), cfg)


def station_herding_by_group_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """How much the cars of each fleet group crowd the same stations, and what they pay over the base price."""
    return incidents.station_herding_by_group(_t(spark, data_dir, "commands"), _t(spark, data_dir, "stations"), cfg)
