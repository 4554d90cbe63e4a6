-- Each record's app name, from the dictionary only for the placeholder name (DuckDB).
SELECT l.sessionid, coalesce(l.appid, '') AS appid, coalesce(l.appname, '') AS appname,
       CASE WHEN coalesce(l.appname, '') = '其他' THEN d.appname ELSE coalesce(l.appname, '') END AS resolved_name
FROM ad_log l LEFT JOIN (SELECT appid, max(appname) AS appname FROM app_dict GROUP BY appid) d ON coalesce(l.appid, '') = d.appid
