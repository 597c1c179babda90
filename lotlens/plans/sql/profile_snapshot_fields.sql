-- uses: snapshot_records
WITH RECURSIVE members AS (
    SELECT snapshot_records.path, seq, member.key AS field, member.value AS node, [member.id] AS route
    FROM snapshot_records, json_each(item) member
    UNION ALL
    SELECT members.path, seq, field || '.' || member.key, member.value, list_append(route, member.id)
    FROM members, json_each(node) member
    WHERE json_type(node) = 'OBJECT'
), fields AS (
    SELECT path, field,
        CASE json_type(node) WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
            WHEN 'VARCHAR' THEN 'text' ELSE 'number' END AS kind,
        CASE WHEN kind = 'text' OR regexp_full_match(node, '-?\d+') THEN json_extract_string(node, '$') END AS text,
        nullif(regexp_replace(upper(text), '[^A-Z0-9]', '', 'g'), '') AS key
    FROM members
    WHERE json_type(node) <> 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY path, seq, field ORDER BY route DESC) = 1
), wanted AS (
    SELECT regexp_replace(upper(COLUMNS('^(lote|contrato)$')), '[^A-Z0-9]', '', 'g') FROM current_catalog
)
SELECT field, count(DISTINCT path) AS files, count(*) AS records,
    count(*) FILTER (kind <> 'null' AND text IS DISTINCT FROM '') AS filled,
    string_agg(DISTINCT kind, ', ' ORDER BY kind) AS json_types, count(DISTINCT nullif(text, '')) AS distinct_texts,
    count(DISTINCT key) FILTER (key IN (SELECT lote FROM wanted)) AS lote_keys,
    count(DISTINCT key) FILTER (key IN (SELECT contrato FROM wanted)) AS contrato_keys
FROM fields
GROUP BY field
