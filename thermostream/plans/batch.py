"""Reports computed in batch from the telemetry tables.

Bronze, quarantine and silver are built here with the same functions the
streaming stages use; pointed at the stored tables instead, the reports
are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostream.functions.limits import acceptance_limits as limits_of_types
from thermostream.functions.messages import encode_reading, event_time_text as render_event_time
from thermostream.operators import alarms, fields, grids, models, ordered, peers, prediction, quality, stats
from thermostream.sources.tables import Telemetry, spread_thin_scan


def acceptance_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted temperature range of each sensor type (1% and 99% quantiles)."""
    return limits_of_types(Telemetry(spark, data_dir).sensor_types)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message beside its text and parsed fields, unfiltered."""
    return Telemetry(spark, data_dir).routed.select(
        "sequence_number",
        "partition_id",
        "enqueued_time",
        F.col("body").cast("string").alias("payload"),
        "timestamp",
        "deviceId",
        "temperature",
    )


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings written back as JSON bodies, ERROR for a missing temperature."""
    r = Telemetry(spark, data_dir).routed
    body = encode_reading(F.col("timestamp"), F.col("deviceId"), F.col("temperature"))
    return r.select("sequence_number", "partition_id", F.encode(body, "UTF-8").alias("body"))


def event_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze event times rendered in the wire layout."""
    b = Telemetry(spark, data_dir).bronze.where(F.col("timestamp").isNotNull())
    return b.select("timestamp", render_event_time(F.col("timestamp")).alias("event_time_text"))


def bronze_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings that still carry a null time, a null device or NaN."""
    return quality.bronze_null_fields(Telemetry(spark, data_dir).bronze)


def partition_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose routing key disagrees with the device id in the body."""
    return quality.partition_key_mismatch(Telemetry(spark, data_dir).routed)


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages by reason."""
    return quality.quarantine_reasons(Telemetry(spark, data_dir).quarantine)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries and resent bodies per hub partition."""
    return quality.duplicate_report(Telemetry(spark, data_dir).routed)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sequence numbers per hub partition."""
    return ordered.sequence_gaps(Telemetry(spark, data_dir).messages)


def hub_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per hub partition per minute."""
    return stats.hub_throughput(Telemetry(spark, data_dir).messages)


def ingest_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-to-hub lag per partition and arrival hour."""
    return stats.ingest_lag_stats(Telemetry(spark, data_dir).bronze_envelope)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile lag per partition."""
    return stats.approx_lag_percentiles(Telemetry(spark, data_dir).bronze_envelope)


def clock_skew_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with readings stamped after their arrival."""
    return stats.clock_skew_devices(Telemetry(spark, data_dir).bronze_envelope)


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices sending at least 1% of all messages."""
    t = Telemetry(spark, data_dir)
    return stats.heavy_senders(t.routed, t.messages.count())


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per device."""
    return stats.approx_temperature_percentiles(Telemetry(spark, data_dir).bronze)


def approx_distinct_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sending devices per hour."""
    return stats.approx_distinct_devices_hourly(Telemetry(spark, data_dir).bronze)


def hourly_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature range and mean per device and event-time hour."""
    return stats.hourly_device_stats(Telemetry(spark, data_dir).bronze)


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent valid reading."""
    return stats.latest_reading_per_device(Telemetry(spark, data_dir).bronze)


def unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders of valid readings missing from the device registry."""
    t = Telemetry(spark, data_dir)
    return quality.unregistered_devices(t.bronze, t.devices)


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices without a valid reading."""
    t = Telemetry(spark, data_dir)
    return quality.silent_devices(t.devices, t.bronze)


def orphan_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices whose type or site is missing."""
    t = Telemetry(spark, data_dir)
    return quality.orphan_registry_rows(t.devices, t.sensor_types, t.locations)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings arriving more than 30 minutes behind the event time seen so far."""
    return ordered.late_arrivals(Telemetry(spark, data_dir).bronze_envelope)


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in temperature and time since each device's previous reading."""
    return ordered.reading_deltas(Telemetry(spark, data_dir).bronze)


def rolling_mean_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each device's last ten readings."""
    return ordered.rolling_mean(Telemetry(spark, data_dir).bronze)


def ewma_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed temperature per device."""
    return ordered.ewma(Telemetry(spark, data_dir).bronze)


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences over 30 minutes per device."""
    return ordered.device_outages(Telemetry(spark, data_dir).bronze)


def device_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from their device's own baseline."""
    return models.device_baseline_anomalies(Telemetry(spark, data_dir).bronze)


def fit_type_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed temperature distribution and limits per sensor type."""
    t = Telemetry(spark, data_dir)
    return models.fit_type_distributions(t.bronze, t.devices)


def robust_type_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clipped temperature distribution and limits per sensor type."""
    t = Telemetry(spark, data_dir)
    return models.robust_type_limits(t.bronze, t.devices)


def limit_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured against fitted acceptance limits."""
    t = Telemetry(spark, data_dir)
    return models.limit_drift_report(t.sensor_types, models.fit_type_distributions(t.bronze, t.devices))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour mean temperature per device."""
    return models.temperature_forecast(Telemetry(spark, data_dir).bronze)


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped by behaviour profile."""
    t = Telemetry(spark, data_dir)
    return models.device_profile_clusters(models.device_profiles(t.routed, t.silver))


# -- reports over silver ------------------------------------------------------


def alarm_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per sensor per five-minute window, ordered by window start."""
    return alarms.alarm_dashboard(Telemetry(spark, data_dir).silver)


def alarm_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per sensor per UTC day."""
    return alarms.dashboard_columns(alarms.windowed_alarm_counts(Telemetry(spark, data_dir).silver, "1 day"))


def sliding_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per sensor over 15-minute windows sliding by 5 minutes."""
    return alarms.sliding_alarm_windows(Telemetry(spark, data_dir).silver)


def alarms_by_site_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms and alarming devices per site per hour."""
    return alarms.alarms_by_site_window(Telemetry(spark, data_dir).silver)


def alarms_by_type_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and alarms per sensor type and manufacturer label."""
    return alarms.alarms_by_type_manufacturer(Telemetry(spark, data_dir).silver)


def device_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each enriched device's readings that alarmed."""
    return alarms.device_alert_rates(Telemetry(spark, data_dir).silver)


def top_alarm_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with most alarms."""
    return alarms.top_alarm_devices(Telemetry(spark, data_dir).silver)


def rank_devices_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices ranked within their site by alarms."""
    return alarms.rank_devices_per_site(Telemetry(spark, data_dir).silver)


def alarm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alarm totals per device, per site and overall."""
    return alarms.alarm_rollup(Telemetry(spark, data_dir).silver)


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's alarms grouped into episodes."""
    return ordered.alarm_episodes(alarms.alarm_rows(Telemetry(spark, data_dir).silver))


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: readings, range, mean and alarms."""
    return stats.device_daily_summary(Telemetry(spark, data_dir).silver)


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: devices, readings, alarms and mean temperature."""
    return alarms.site_summary(Telemetry(spark, data_dir).silver)


def site_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with coordinates, sensors and alarms."""
    t = Telemetry(spark, data_dir)
    return alarms.site_map_markers(t.locations, t.sensors, t.silver)


def hourly_site_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature trend per site per hour."""
    return stats.hourly_site_temperature(Telemetry(spark, data_dir).silver)


def device_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered device: messages, readings, last reading, faults, alarms, silences."""
    t = Telemetry(spark, data_dir)
    return quality.device_health_scorecard(
        t.devices, t.routed, t.silver, ordered.device_outages(t.bronze)
    )


def type_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per sensor type under configured, fitted and robust limits."""
    t = Telemetry(spark, data_dir)
    return models.type_limit_backtest(
        t.bronze,
        t.devices,
        limits_of_types(t.sensor_types),
        models.fit_type_distributions(t.bronze, t.devices),
        models.robust_type_limits(t.bronze, t.devices),
    )


def alarm_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm episodes of an hour or more, with sensor and site, for paging."""
    t = Telemetry(spark, data_dir)
    episodes = ordered.alarm_episodes(alarms.alarm_rows(t.silver))
    return alarms.alarm_escalations(episodes, t.sensors, t.locations)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that message bodies carry, to notice new and changed ones."""
    return fields.field_profile(spread_thin_scan(Telemetry(spark, data_dir).messages))


def regular_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings on a five-minute grid, for charts and models."""
    return grids.regular_readings(Telemetry(spark, data_dir).bronze)


def device_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature of each device against its sensor type, to find faulty sensors."""
    t = Telemetry(spark, data_dir)
    return peers.device_peer_comparison(t.silver, t.devices)


def alarm_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of an alarm in the coming hour per device, and how the last day was predicted."""
    return prediction.predict_alarms(Telemetry(spark, data_dir).silver)
