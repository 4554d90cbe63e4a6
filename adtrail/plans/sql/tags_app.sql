-- App tags: APP + the resolved app name; none when it resolves to null (DuckDB).
WITH dict AS (SELECT appid, max(appname) AS appname FROM app_dict GROUP BY appid),
resolved AS (
    SELECT l.sessionid,
           CASE WHEN coalesce(l.appname, '') = '其他' THEN d.appname ELSE coalesce(l.appname, '') END AS name
    FROM ad_log l LEFT JOIN dict d ON coalesce(l.appid, '') = d.appid
)
SELECT sessionid, 'APP' || name AS tag, CAST(1 AS BIGINT) AS weight FROM resolved WHERE name IS NOT NULL
