-- Ad slot tags: LC + two-digit slot type code for types above 0, LN + slot type name when not blank (DuckDB).
-- Blank means only characters that Java's Character.isWhitespace accepts.
SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight
FROM (
    SELECT sessionid, CASE WHEN adspacetype < 10 THEN 'LC0' ELSE 'LC' END || CAST(adspacetype AS VARCHAR) AS tag
    FROM ad_log WHERE coalesce(adspacetype, 0) > 0
    UNION ALL
    SELECT sessionid, 'LN' || adspacetypename AS tag
    FROM ad_log
    WHERE regexp_matches(coalesce(adspacetypename, ''),
                         '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
)
