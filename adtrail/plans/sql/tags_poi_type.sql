-- Point-of-interest category tags of each geocoder response: BT + each non-empty part of
-- every string POI type, split at ';' and ',', one row per tag with weight 1 (DuckDB).
-- A response succeeds when its body is a JSON object whose status, a number or numeric
-- text, has an integer part other than 0.
WITH bodies AS (
    SELECT long, lat, CASE WHEN ok THEN body ELSE '{}' END AS v, ok
    FROM (SELECT long, lat, body,
                 coalesce(json_valid(body), false)
                 AND json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT' AS ok
          FROM geo_responses)
),
succeeded AS (
    SELECT long, lat, v FROM bodies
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
    SELECT long, lat, unnest(CAST(json_extract(v, '$.regeocode.pois') AS JSON[])) AS p FROM succeeded
),
types AS (
    SELECT long, lat, json_extract_string(p, '$.type') AS t FROM pois
    WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.type') = 'VARCHAR'
),
parts AS (
    SELECT long, lat, unnest(string_split_regex(t, '[;,]')) AS part FROM types
)
SELECT long, lat, 'BT' || part AS tag, CAST(1 AS BIGINT) AS weight FROM parts WHERE part <> ''
