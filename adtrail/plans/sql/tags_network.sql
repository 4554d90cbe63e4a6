-- Network tags, each ending in one space (DuckDB).
SELECT sessionid,
       CASE networkmannername WHEN 'Wifi' THEN 'D00020001 ' WHEN '4G' THEN 'D00020002 '
            WHEN '3G' THEN 'D00020003 ' WHEN '2G' THEN 'D00020004 ' ELSE 'D00020005 ' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_log
