-- Business-area names of each geocoder response, in order: the non-empty comma parts of
-- each string name in regeocode.addressComponent.businessAreas; [] when the response
-- fails or the path is missing, empty or of another type (DuckDB).
WITH bodies AS (
    SELECT long, lat, CASE WHEN ok THEN body ELSE '{}' END AS v, ok
    FROM (SELECT long, lat, body,
                 coalesce(json_valid(body), false)
                 AND json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT' AS ok
          FROM geo_responses)
),
checked AS (
    SELECT long, lat, v,
           ok
           AND coalesce(trunc(CASE WHEN json_type(v, '$.status') = 'VARCHAR'
                                   THEN TRY_CAST(json_extract_string(v, '$.status') AS DOUBLE)
                                   WHEN json_type(v, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                                   THEN CAST(json_extract(v, '$.status') AS DOUBLE) END), 0) <> 0
           AND coalesce(json_type(v, '$.regeocode') = 'OBJECT', false)
           AND coalesce(len(json_keys(CASE WHEN json_type(v, '$.regeocode') = 'OBJECT'
                                           THEN json_extract(v, '$.regeocode') ELSE '{}' END)) > 0, false)
           AND coalesce(json_type(v, '$.regeocode.addressComponent') = 'OBJECT', false)
           AND coalesce(len(json_keys(CASE WHEN json_type(v, '$.regeocode.addressComponent') = 'OBJECT'
                                           THEN json_extract(v, '$.regeocode.addressComponent') ELSE '{}' END)) > 0, false)
           AND coalesce(json_type(v, '$.regeocode.addressComponent.businessAreas') = 'ARRAY', false) AS usable
    FROM bodies
)
SELECT long, lat,
       CASE WHEN usable THEN flatten(list_transform(
           CAST(CASE WHEN usable THEN json_extract(v, '$.regeocode.addressComponent.businessAreas') ELSE '[]' END
                AS JSON[]),
           lambda e: CASE WHEN json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.name') = 'VARCHAR', false)
                          THEN list_filter(string_split(json_extract_string(e, '$.name'), ','), lambda x: x <> '')
                          ELSE CAST([] AS VARCHAR[]) END))
            ELSE CAST([] AS VARCHAR[]) END AS areas
FROM checked
