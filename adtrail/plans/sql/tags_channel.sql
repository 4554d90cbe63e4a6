-- Channel tags: CN + channel id, null read as '' (DuckDB).
SELECT sessionid, 'CN' || coalesce(channelid, '') AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_log
