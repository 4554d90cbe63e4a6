-- Province and city tags, skipping the exact placeholder 未知 (DuckDB).
SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight
FROM (
    SELECT sessionid, 'ZP' || coalesce(provincename, '') AS tag FROM ad_log WHERE coalesce(provincename, '') <> '未知'
    UNION ALL
    SELECT sessionid, 'ZC' || coalesce(cityname, '') AS tag FROM ad_log WHERE coalesce(cityname, '') <> '未知'
)
