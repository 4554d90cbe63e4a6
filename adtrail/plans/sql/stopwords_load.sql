-- The distinct stop words (DuckDB).
SELECT DISTINCT word FROM stop_words
