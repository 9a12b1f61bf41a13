"""Registry of all jobs, keyed by their command-line name."""

from airshed.plans.feeds.listings import (
    listed_locations,
    location_history,
    sensor_catalog,
)
from airshed.plans.feeds.responses import feed_staleness, poll_audit, reading_outcomes
from airshed.plans.history.cleaning import normalize_units, validate_measurements
from airshed.plans.history.revisions import compact_history, merge_measurements
from airshed.plans.history.summaries import approx_network_counts, update_daily_summary
from airshed.plans.ingest.boundaries import load_ward_boundaries
from airshed.plans.ingest.measurements import ingest_measurements
from airshed.plans.ingest.stations import ingest_station_sample, upsert_station_registry
from airshed.plans.maps.hotspots import hotspot_regions
from airshed.plans.maps.layers import (
    marker_clusters,
    pollution_map_markers,
    pollution_map_zones,
    risk_map,
)
from airshed.plans.maps.surfaces import (
    pm25_surface,
    ward_daily_exposure,
    ward_pm25_fill,
)
from airshed.plans.models.dispersion import wind_dispersion
from airshed.plans.models.faults import sensor_fault_scores
from airshed.plans.models.forecasts import exceedance_forecast, pm25_forecast
from airshed.plans.models.profiles import station_profile_clusters
from airshed.plans.models.weather_model import (
    pm25_weather_model,
    weather_normalized_pm25,
)
from airshed.plans.network.calibration import sensor_calibration
from airshed.plans.network.coverage import (
    monitor_placement,
    unmonitored_wards,
    unplaced_positions,
    ward_coverage,
)
from airshed.plans.network.identities import station_identities
from airshed.plans.network.movements import station_movements
from airshed.plans.refresh import publish_overlays, refresh_all
from airshed.plans.stations.air_quality_index import station_air_quality_index
from airshed.plans.stations.health import (
    neighbour_check,
    pm25_spikes,
    station_completeness,
    stuck_sensors,
)
from airshed.plans.stations.series import (
    exceedance_episodes,
    hourly_gap_fill,
    rolling_24h_pm25,
    station_trends,
)
from airshed.plans.weather.alignment import nearest_time_weather
from airshed.plans.weather.correlations import parameter_correlations
from airshed.plans.weather.directions import pollution_rose, pollution_source_map
from airshed.plans.weather.fits import (
    fit_confidence_band,
    robust_weather_fits,
    station_weather_fits,
)
from airshed.plans.weather.reports import (
    data_availability,
    humidity_report,
    parameter_summary,
    weather_report,
    wide_readings,
)
from airshed.plans.weather.wind import (
    scatter_sample,
    wind_cleansing_curve,
    wind_lag_correlation,
    wind_pm25_pairs,
)
from airshed.plans.zones.areas import (
    approx_zone_percentiles,
    area_rollup,
    readings_by_ward,
    worst_stations,
)
from airshed.plans.zones.risk import (
    current_zone_risk,
    daily_zone_risk,
    diurnal_profile,
    zone_compliance,
    zone_risk,
)
from airshed.plans.zones.sensitivity import (
    balanced_zone_risk,
    repeat_bias,
    rezoning_impact,
)
from airshed.streaming.ingest import stream_ingest
from airshed.streaming.stations import (
    stream_distinct_readings,
    stream_humidity_pairs,
    stream_latest_readings,
    stream_station_sessions,
)
from airshed.streaming.zones import (
    stream_risk_alerts,
    stream_zone_risk,
    stream_zone_windows,
)

JOBS = {
    job.__name__: job
    for job in (
        ingest_measurements,
        ingest_station_sample,
        upsert_station_registry,
        load_ward_boundaries,
        refresh_all,
        publish_overlays,
        listed_locations,
        sensor_catalog,
        location_history,
        reading_outcomes,
        poll_audit,
        feed_staleness,
        validate_measurements,
        normalize_units,
        compact_history,
        merge_measurements,
        update_daily_summary,
        approx_network_counts,
        pollution_map_zones,
        pollution_map_markers,
        marker_clusters,
        risk_map,
        pm25_surface,
        ward_daily_exposure,
        ward_pm25_fill,
        hotspot_regions,
        zone_risk,
        current_zone_risk,
        daily_zone_risk,
        zone_compliance,
        diurnal_profile,
        readings_by_ward,
        area_rollup,
        worst_stations,
        approx_zone_percentiles,
        rezoning_impact,
        repeat_bias,
        balanced_zone_risk,
        unmonitored_wards,
        ward_coverage,
        unplaced_positions,
        monitor_placement,
        station_identities,
        station_movements,
        sensor_calibration,
        rolling_24h_pm25,
        exceedance_episodes,
        station_trends,
        hourly_gap_fill,
        station_air_quality_index,
        station_completeness,
        stuck_sensors,
        pm25_spikes,
        neighbour_check,
        wide_readings,
        humidity_report,
        weather_report,
        parameter_summary,
        data_availability,
        station_weather_fits,
        fit_confidence_band,
        robust_weather_fits,
        parameter_correlations,
        nearest_time_weather,
        wind_pm25_pairs,
        scatter_sample,
        wind_cleansing_curve,
        wind_lag_correlation,
        pollution_rose,
        pollution_source_map,
        pm25_weather_model,
        weather_normalized_pm25,
        pm25_forecast,
        exceedance_forecast,
        station_profile_clusters,
        wind_dispersion,
        sensor_fault_scores,
        stream_ingest,
        stream_zone_risk,
        stream_zone_windows,
        stream_risk_alerts,
        stream_distinct_readings,
        stream_latest_readings,
        stream_humidity_pairs,
        stream_station_sessions,
    )
}
