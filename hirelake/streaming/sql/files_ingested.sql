WITH arrived AS (SELECT *, file_time AS run_ts FROM {{keyed_lake_rows}}) FROM {{newest_merged}}
