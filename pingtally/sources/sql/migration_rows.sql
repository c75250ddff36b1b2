-- Both migration tables, flattened. The lists hold one value per component, in the same order.
WITH pings AS (
    SELECT 'stable' AS side, * FROM migration_stable
    UNION ALL
    SELECT 'live' AS side, * FROM migration_live
)
SELECT
    side,
    document_id,
    make_timestamp(epoch_us(submission_timestamp)) AS submitted,
    submitted::DATE AS date,
    client_info.client_id,
    client_info.app_build,
    client_info.os_version,
    client_info.device_model,
    ping_info.seq,
    make_timestamp(epoch_us(ping_info.end_time)) AS ended,
    [
        'history', 'bookmarks', 'open_tabs', 'fxa', 'gecko', 'logins', 'settings', 'addons',
        'telemetry_identifiers', 'search', 'pinned_sites'
    ] AS components,
    [
        metrics.boolean.migration_history_any_failures,
        metrics.boolean.migration_bookmarks_any_failures,
        metrics.boolean.migration_open_tabs_any_failures,
        metrics.boolean.migration_fxa_any_failures,
        metrics.boolean.migration_gecko_any_failures,
        metrics.boolean.migration_logins_any_failures,
        metrics.boolean.migration_settings_any_failures,
        metrics.boolean.migration_addons_any_failures,
        metrics.boolean.migration_telemetry_identifiers_any_failures,
        metrics.boolean.migration_search_any_failures,
        metrics.boolean.migration_pinned_sites_any_failures
    ] AS flags,
    [
        metrics.counter.migration_history_failure_reason,
        metrics.counter.migration_bookmarks_failure_reason,
        metrics.counter.migration_open_tabs_failure_reason,
        metrics.counter.migration_fxa_failure_reason,
        metrics.counter.migration_gecko_failure_reason,
        metrics.counter.migration_logins_failure_reason,
        metrics.counter.migration_settings_failure_reason,
        metrics.counter.migration_addons_failure_reason,
        metrics.counter.migration_telemetry_identifiers_failure_reason,
        metrics.counter.migration_search_failure_reason,
        metrics.counter.migration_pinned_sites_failure_reason
    ] AS failure_codes,
    [
        metrics.counter.migration_history_success_reason,
        metrics.counter.migration_bookmarks_success_reason,
        metrics.counter.migration_open_tabs_success_reason,
        metrics.counter.migration_fxa_success_reason,
        metrics.counter.migration_gecko_success_reason,
        metrics.counter.migration_logins_success_reason,
        metrics.counter.migration_settings_success_reason,
        metrics.counter.migration_addons_success_reason,
        metrics.counter.migration_telemetry_identifiers_success_reason,
        metrics.counter.migration_search_success_reason,
        metrics.counter.migration_pinned_sites_success_reason
    ] AS success_codes,
    [
        metrics.timespan.migration_history_total_duration.value,
        metrics.timespan.migration_bookmarks_total_duration.value,
        metrics.timespan.migration_open_tabs_total_duration.value,
        metrics.timespan.migration_fxa_total_duration.value,
        metrics.timespan.migration_gecko_total_duration.value,
        metrics.timespan.migration_logins_total_duration.value,
        metrics.timespan.migration_settings_total_duration.value,
        metrics.timespan.migration_addons_total_duration.value,
        metrics.timespan.migration_telemetry_identifiers_total_duration.value,
        metrics.timespan.migration_search_total_duration.value,
        metrics.timespan.migration_pinned_sites_total_duration.value
    ] AS durations,
    metrics.labeled_string.migration_migration_versions AS versions,
    list_filter(components, lambda name, i: flags[i]) AS failed
FROM pings
