WITH pings AS (
    SELECT
        *,
        list_zip(flags, failure_codes, success_codes) AS parts,
        [entry.key FOR entry IN versions IF entry.key IS NOT NULL] AS version_keys
    FROM ${unified_rows}
), checks AS (
    SELECT date, unnest([
        ('no_client', coalesce(client_id, '') = ''),
        ('no_build', coalesce(app_build, '') = ''),
        ('no_flags', list_count(flags) = 0),
        ('failure_without_code', len([p FOR p IN parts IF p[1] AND p[2] IS NULL]) > 0),
        ('code_without_failure', len([p FOR p IN parts IF p[1] IS NOT TRUE AND p[2] NOT NULL]) > 0),
        ('both_codes', len([p FOR p IN parts IF p[2] NOT NULL AND p[3] NOT NULL]) > 0),
        ('negative_duration', list_min(durations) < 0),
        ('repeated_version_key', list_unique(version_keys) < len(version_keys))
    ]) AS result
    FROM pings
)
SELECT date, result[1] AS rule, count(*) AS pings, count(*) FILTER (result[2]) AS violations
FROM checks
GROUP BY ALL
