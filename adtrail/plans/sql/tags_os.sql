-- Operating system tags (DuckDB).
SELECT sessionid,
       CASE coalesce(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
            ELSE 'D00010004' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_log
