-- Per-record funnel values under the core rules (DuckDB).
WITH log AS (
    SELECT sessionid,
           coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
           coalesce(iseffective, 0) AS iseffective, coalesce(isbilling, 0) AS isbilling,
           coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin, coalesce(adorderid, 0) AS adorderid,
           coalesce(winprice, 0) AS winprice, coalesce(adpayment, 0) AS adpayment,
           (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1) AS B
    FROM ad_log
),
m AS (
    SELECT *,
           CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS amt_all_rpt,
           CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS amt_eff_rpt,
           CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS amt_adr_rpt,
           CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS amt_display,
           CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS amt_click,
           CAST(B AND isbid = 1 AS INTEGER) AS amt_in_compete,
           CAST(B AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 AS INTEGER) AS amt_win_compete,
           CASE WHEN B AND iswin = 1 AND isbid <> 1 THEN winprice / 1000.0 ELSE 0.0 END AS amt_100perWinprice,
           CASE WHEN B AND iswin = 1 AND isbid <> 1 THEN adpayment / 1000.0 ELSE 0.0 END AS amt_100perAdpay
    FROM log
)
SELECT sessionid, amt_all_rpt, amt_eff_rpt, amt_adr_rpt, amt_display, amt_click, amt_in_compete,
       amt_win_compete, amt_100perWinprice, amt_100perAdpay
FROM m
