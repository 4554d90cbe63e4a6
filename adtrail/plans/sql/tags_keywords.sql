-- Keyword tags: parts of keywords split at '|' with 3 to 8 UTF-16 code units that are not stop words (DuckDB).
WITH parts AS (
    SELECT sessionid, unnest(string_split(coalesce(keywords, ''), '|')) AS word FROM ad_log
),
sized AS (
    SELECT sessionid, word,
           length(word) + (length(word) - length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '', 'g'))) AS units
    FROM parts
)
SELECT sessionid, 'K' || word AS tag, CAST(1 AS BIGINT) AS weight
FROM sized
WHERE units BETWEEN 3 AND 8 AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
