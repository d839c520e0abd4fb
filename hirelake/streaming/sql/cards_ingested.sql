WITH arrived AS (SELECT *, '' AS object_key FROM {{keyed_cards}}) FROM {{newest_merged}}
