FROM {{sightings}} QUALIFY NOT bool_or(overlong) OVER (PARTITION BY run_ts)
