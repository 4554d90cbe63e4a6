-- One name per app id: the greatest non-null name by code point (DuckDB).
SELECT appid, max(appname) AS appname FROM app_dict GROUP BY appid
