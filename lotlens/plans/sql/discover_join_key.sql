WITH candidates AS (
    SELECT column_name AS source_column, row_number() OVER () AS place
    FROM (DESCRIBE listings)
    WHERE column_type = 'VARCHAR'
), offered AS (
    SELECT DISTINCT source_column, regexp_replace(upper(text), '[^A-Z0-9]', '', 'g') AS match_key
    FROM (UNPIVOT (SELECT * EXCLUDE (row_no, fetched_at) FROM listings)
        ON COLUMNS(*) INTO NAME source_column VALUE text)
), wanted AS (
    SELECT DISTINCT target, regexp_replace(upper(text), '[^A-Z0-9]', '', 'g') AS match_key
    FROM current_catalog UNPIVOT (text FOR target IN (lote, contrato))
), counted AS (
    SELECT target, source_column, place, count(match_key) AS shared_keys
    FROM (SELECT *, unnest(['lote', 'contrato']) AS target FROM candidates)
    LEFT JOIN (FROM offered JOIN wanted USING (match_key) WHERE match_key <> '') USING (target, source_column)
    GROUP BY ALL
)
SELECT target, source_column, shared_keys,
    shared_keys > 0 AND row_number() OVER (PARTITION BY target ORDER BY shared_keys DESC, place) = 1 AS chosen
FROM counted
