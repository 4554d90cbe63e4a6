-- Component members: the sorted distinct usable ids of each person, [] when none (DuckDB).
-- Records sharing a usable id (not null, not '') are linked; a person is labelled by its
-- smallest record id. The recursion keeps every (record, reachable record) pair, so it
-- states the result for small tables; it is not a way to compute it.
WITH RECURSIVE usable AS (
    SELECT DISTINCT record_id, id FROM (SELECT record_id, unnest(ids) AS id FROM id_records)
    WHERE id IS NOT NULL AND id <> ''
),
firsts AS (SELECT id, min(record_id) AS first FROM usable GROUP BY id),
links AS (
    SELECT u.record_id AS a, f.first AS b FROM usable u JOIN firsts f USING (id)
    UNION
    SELECT f.first AS a, u.record_id AS b FROM usable u JOIN firsts f USING (id)
),
reach(rec, label) AS (
    SELECT record_id, record_id FROM id_records
    UNION
    SELECT l.b, r.label FROM reach r JOIN links l ON r.rec = l.a
),
linkage AS (SELECT rec AS record_id, min(label) AS component FROM reach GROUP BY rec)
SELECT l.component,
       coalesce(list_sort(list_distinct(list(u.id) FILTER (WHERE u.id IS NOT NULL))), CAST([] AS VARCHAR[])) AS ids
FROM linkage l LEFT JOIN usable u USING (record_id)
GROUP BY l.component
