-- Points of interest per business area: each non-empty comma part of every non-blank
-- string POI businessarea, over successful geocoder responses, counted (DuckDB).
-- Blank means only characters that Java's Character.isWhitespace accepts.
-- A response succeeds when its body is a JSON object whose status, a number or numeric
-- text, has an integer part other than 0.
WITH bodies AS (
    SELECT CASE WHEN ok THEN body ELSE '{}' END AS v, ok
    FROM (SELECT body,
                 coalesce(json_valid(body), false)
                 AND json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT' AS ok
          FROM geo_responses)
),
succeeded AS (
    SELECT v FROM bodies
    WHERE ok
      AND coalesce(trunc(CASE WHEN json_type(v, '$.status') = 'VARCHAR'
                               THEN TRY_CAST(json_extract_string(v, '$.status') AS DOUBLE)
                               WHEN json_type(v, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                               THEN CAST(json_extract(v, '$.status') AS DOUBLE) END), 0) <> 0
      AND json_type(v, '$.regeocode') = 'OBJECT'
      AND len(json_keys(json_extract(v, '$.regeocode'))) > 0
      AND json_type(v, '$.regeocode.pois') = 'ARRAY'
),
pois AS (
    SELECT unnest(CAST(json_extract(v, '$.regeocode.pois') AS JSON[])) AS p FROM succeeded
),
areas AS (
    SELECT json_extract_string(p, '$.businessarea') AS a FROM pois
    WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.businessarea') = 'VARCHAR'
),
parts AS (
    SELECT unnest(string_split(a, ',')) AS part FROM areas
    WHERE regexp_matches(a, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
)
SELECT part AS area, count(*) AS ct FROM parts WHERE part <> '' GROUP BY part
