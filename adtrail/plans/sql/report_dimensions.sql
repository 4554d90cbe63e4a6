-- Carrier, network, device type and OS report buckets of each record (DuckDB).
SELECT sessionid,
       CASE WHEN ispname IN ('移动', '联通', '电信') THEN ispname ELSE '其他' END AS pname,
       CASE WHEN networkmannername IN ('2G', '3G', '4G', 'Wifi') THEN networkmannername ELSE '其他' END AS net_type,
       CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS devicetypes,
       CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' ELSE '其他' END AS clientname
FROM ad_log
