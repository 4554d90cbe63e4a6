-- JSON log lines counted per province and city, bad lines under (null, null) (DuckDB).
SELECT provincename, cityname, count(*) AS ct
FROM (
SELECT CASE WHEN ok THEN
           CASE json_type(v, '$.provincename') WHEN 'VARCHAR' THEN json_extract_string(v, '$.provincename')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.provincename') AS VARCHAR) END
       END AS provincename,
       CASE WHEN ok THEN
           CASE json_type(v, '$.cityname') WHEN 'VARCHAR' THEN json_extract_string(v, '$.cityname')
                WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.cityname') AS VARCHAR) END
       END AS cityname
FROM (
    SELECT ok, CASE WHEN ok THEN value ELSE '{}' END AS v
    FROM (SELECT value,
                 coalesce(json_valid(value), false)
                 AND json_type(CASE WHEN json_valid(value) THEN value ELSE '0' END) = 'OBJECT' AS ok
          FROM json_log_lines)
)
)
GROUP BY provincename, cityname
