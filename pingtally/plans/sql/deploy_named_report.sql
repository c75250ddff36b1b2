SELECT * FROM ${component_attempts} WHERE component = 'settings'
