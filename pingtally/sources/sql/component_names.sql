SELECT unnest([
    'history', 'bookmarks', 'open_tabs', 'fxa', 'gecko', 'logins', 'settings', 'addons',
    'telemetry_identifiers', 'search', 'pinned_sites'
]) AS component
