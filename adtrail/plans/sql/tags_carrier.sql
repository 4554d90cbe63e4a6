-- Carrier tags (DuckDB).
SELECT sessionid,
       CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003'
            ELSE 'D00030004' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_log
