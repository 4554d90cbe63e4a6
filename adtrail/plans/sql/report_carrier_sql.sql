-- Funnel measures per carrier bucket under the sql rules (DuckDB).
WITH log AS (
    SELECT CASE WHEN ispname IN ('移动', '联通', '电信') THEN ispname ELSE '其他' END AS pname,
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
           CAST(B AS INTEGER) AS amt_in_compete,
           CAST(B AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS amt_win_compete,
           CASE WHEN B AND iswin = 1 THEN winprice / 100.0 ELSE 0.0 END AS amt_100perWinprice,
           CASE WHEN B AND iswin = 1 THEN adpayment / 100.0 ELSE 0.0 END AS amt_100perAdpay
    FROM log
)
SELECT pname,
       CAST(sum(amt_all_rpt) AS BIGINT) AS amt_all_rpt, CAST(sum(amt_eff_rpt) AS BIGINT) AS amt_eff_rpt,
       CAST(sum(amt_adr_rpt) AS BIGINT) AS amt_adr_rpt, CAST(sum(amt_display) AS BIGINT) AS amt_display,
       CAST(sum(amt_click) AS BIGINT) AS amt_click, CAST(sum(amt_in_compete) AS BIGINT) AS amt_in_compete,
       CAST(sum(amt_win_compete) AS BIGINT) AS amt_win_compete,
       CAST(sum(amt_100perWinprice) AS DOUBLE) AS amt_100perWinprice, CAST(sum(amt_100perAdpay) AS DOUBLE) AS amt_100perAdpay
FROM m GROUP BY pname
