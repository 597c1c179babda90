WITH ids AS (
    SELECT name, nullif(regexp_extract(name, '\d{20,}'), '') AS file_id,
        '20\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])' AS plausible,
        regexp_replace(file_id, '(20\d{6})', '<\1', 'g') AS marked,
        [rpad(stamp, 14, '0') FOR stamp IN regexp_extract_all(file_id, '20\d{6}(\d{6})?')] AS stamps
    FROM (SELECT pdf_path AS name FROM catalog_lots
          UNION SELECT source_file_resultado FROM winning_bids
          UNION SELECT path FROM document_pages)
)
SELECT name, file_id,
    CASE WHEN '<' IN marked THEN split_part(marked, '<', 1) END AS first_prefix,
    stamps[1] AS first_stamp,
    CASE WHEN regexp_matches(marked, '<' || plausible)
         THEN replace(regexp_replace(marked, '<' || plausible || '.*', ''), '<', '') END AS valid_prefix,
    [stamp FOR stamp IN stamps IF regexp_matches(stamp, '^' || plausible)][-1] AS valid_stamp,
    try_strptime(valid_stamp[:8], '%Y%m%d')::DATE AS valid_date,
    file_id[:-15] AS stem, right(file_id, 14) AS issued
FROM ids
