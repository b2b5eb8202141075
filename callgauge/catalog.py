"""Registry of the reports and jobs that can run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callgauge.jobs.backfill import backfill_enriched
from callgauge.jobs.erasure import job_erase_users
from callgauge.jobs.history import fill_history_users, republish_history
from callgauge.jobs.quarantine import validate_frames, validate_messages
from callgauge.jobs.retention import job_expire_history
from callgauge.jobs.retry import retry_unknown_users
from callgauge.jobs.users import (
    job_load_users,
    repair_user_store,
    users_insert_if_absent,
)
from callgauge.learning.abuse import abuse_scores
from callgauge.learning.anomalies import behaviour_anomalies
from callgauge.learning.forecast import traffic_forecast
from callgauge.learning.risk import next_week_alert_risk
from callgauge.learning.roles import role_fit
from callgauge.learning.segments import user_segments
from callgauge.plans.accounts import (
    abuse_link_distance,
    coordinated_callers,
    linked_accounts,
    linked_group_traffic,
)
from callgauge.plans.alerts import (
    alert_episodes,
    alert_evidence,
    alerts_by_clock,
    alerts_from_redelivery,
    known_user_alerts,
    repeat_offenders,
    rolling_peak_bursts,
    threshold_sweep,
)
from callgauge.plans.callers import (
    active_users_rolling,
    retention_cohorts,
    role_access_audit,
    top_users_per_day,
    usage_cube,
    user_usage_profile,
    version_migration,
)
from callgauge.plans.calls import (
    decode_frames,
    enrich_events,
    enrich_keep_unknown,
    enriched_from_json,
    enrichment_failures,
    unknown_user_events,
)
from callgauge.plans.estimates import (
    approx_rate_quantiles,
    approx_route_users,
    approx_version_overlap,
)
from callgauge.plans.journeys import frequent_route_sequences, route_transitions
from callgauge.plans.logs import lateness_sweep, log_offset_audit, publish_lag_report
from callgauge.plans.traffic import peak_load, route_traffic_spikes
from callgauge.plans.users import (
    dormant_users,
    misfiled_user_keys,
    scan_user_store,
    stale_user_audit,
    unknown_caller_report,
    user_detail_history,
    user_file_conflicts,
    users_first_wins,
    users_load_audit,
    validate_user_rows,
)
from callgauge.streaming.alerts import (
    count_per_user_window,
    job_rate_alerts,
    stream_alerts_for_role,
    stream_alerts_keep_unknown,
    stream_baseline_alerts,
    stream_sliding_alerts,
    stream_wall_clock_alerts,
)
from callgauge.streaming.cooldown import stream_alert_cooldown
from callgauge.streaming.dedup import stream_archive_messages, stream_dedup_frames
from callgauge.streaming.early_alerts import stream_early_alerts
from callgauge.streaming.end_to_end import job_live_monitor, job_load_enrich_alert
from callgauge.streaming.enrich import job_enrich
from callgauge.streaming.fallbacks import stream_version_fallbacks
from callgauge.streaming.health import stream_lane_health, stream_silent_partitions
from callgauge.streaming.heavy_hitters import stream_heavy_hitters
from callgauge.streaming.late_data import stream_late_data
from callgauge.streaming.limiter import stream_rate_limiter
from callgauge.streaming.sessions import stream_sessions
from callgauge.streaming.tail import job_tail
from callgauge.streaming.usage import stream_route_daily_usage, stream_top_resources
from callgauge.streaming.user_totals import stream_user_totals

_ALL = (
    backfill_enriched,
    fill_history_users,
    republish_history,
    job_expire_history,
    job_erase_users,
    validate_frames,
    validate_messages,
    retry_unknown_users,
    job_load_users,
    users_insert_if_absent,
    repair_user_store,
    abuse_scores,
    behaviour_anomalies,
    traffic_forecast,
    next_week_alert_risk,
    role_fit,
    user_segments,
    linked_accounts,
    linked_group_traffic,
    abuse_link_distance,
    coordinated_callers,
    known_user_alerts,
    alert_evidence,
    alert_episodes,
    repeat_offenders,
    threshold_sweep,
    rolling_peak_bursts,
    alerts_from_redelivery,
    alerts_by_clock,
    usage_cube,
    top_users_per_day,
    user_usage_profile,
    active_users_rolling,
    retention_cohorts,
    version_migration,
    role_access_audit,
    decode_frames,
    enrich_events,
    unknown_user_events,
    enrichment_failures,
    enrich_keep_unknown,
    enriched_from_json,
    approx_route_users,
    approx_version_overlap,
    approx_rate_quantiles,
    route_transitions,
    frequent_route_sequences,
    log_offset_audit,
    publish_lag_report,
    lateness_sweep,
    peak_load,
    route_traffic_spikes,
    scan_user_store,
    validate_user_rows,
    users_first_wins,
    users_load_audit,
    user_file_conflicts,
    stale_user_audit,
    unknown_caller_report,
    misfiled_user_keys,
    dormant_users,
    user_detail_history,
    job_rate_alerts,
    count_per_user_window,
    stream_alerts_for_role,
    stream_alerts_keep_unknown,
    stream_sliding_alerts,
    stream_wall_clock_alerts,
    stream_baseline_alerts,
    stream_alert_cooldown,
    stream_archive_messages,
    stream_dedup_frames,
    stream_early_alerts,
    job_load_enrich_alert,
    job_live_monitor,
    job_enrich,
    stream_version_fallbacks,
    stream_lane_health,
    stream_silent_partitions,
    stream_heavy_hitters,
    stream_late_data,
    stream_rate_limiter,
    stream_sessions,
    job_tail,
    stream_route_daily_usage,
    stream_top_resources,
    stream_user_totals,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query for query in _ALL
}
