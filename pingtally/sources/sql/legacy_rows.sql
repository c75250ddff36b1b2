-- The core pings of the legacy app, flattened.
SELECT
    side, document_id, client_id, os_version, device_model, metadata.uri.app_version,
    make_timestamp(epoch_us(submission_timestamp)) AS submitted
FROM (SELECT 'stable' AS side, * FROM core_stable UNION ALL SELECT 'live', * FROM core_live)
WHERE (normalized_app_name, normalized_os, metadata.uri.app_update_channel)
    = ('Legacy', 'Android', 'beta')
