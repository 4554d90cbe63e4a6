-- Identity components: each device id with the smallest id of its connected group (DuckDB).
-- Edges as in identity_edges, taken both ways; labels spread by a recursive query. The
-- recursion keeps every (id, reachable id) pair, so its cost grows with the square of the
-- largest group: it states the result for small tables, it is not a way to compute it.
WITH RECURSIVE recs AS (
    SELECT list_filter([
        CASE WHEN regexp_matches(coalesce(imei, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM: ' || imei END,
        CASE WHEN regexp_matches(coalesce(mac, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MAC: ' || mac END,
        CASE WHEN regexp_matches(coalesce(openudid, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OP: ' || openudid END,
        CASE WHEN regexp_matches(coalesce(androidid, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AN: ' || androidid END,
        CASE WHEN regexp_matches(coalesce(idfa, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID: ' || idfa END,
        CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM5: ' || imeimd5 END,
        CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MAC5: ' || macmd5 END,
        CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OP5: ' || openudidmd5 END,
        CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AN5: ' || androididmd5 END,
        CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID5: ' || idfamd5 END,
        CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM1: ' || imeisha1 END,
        CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MAC1: ' || macsha1 END,
        CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OP1: ' || openudidsha1 END,
        CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AN1: ' || androididsha1 END,
        CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID1: ' || idfasha1 END
    ], lambda x: x IS NOT NULL) AS ids
    FROM ad_log
),
edges AS (
    SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM recs WHERE len(ids) > 0
),
links AS (
    SELECT src AS a, dst AS b FROM edges UNION SELECT dst AS a, src AS b FROM edges
),
reach(id, label) AS (
    SELECT a, a FROM links
    UNION
    SELECT l.b, r.label FROM reach r JOIN links l ON r.id = l.a
)
SELECT id, min(label) AS component FROM reach GROUP BY id
