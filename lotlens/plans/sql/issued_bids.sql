SELECT *, regexp_extract(source_file_resultado, '\d{20,}') AS file_id, file_id[:-15] AS auction,
    right(file_id, 14) AS issued
FROM winning_bids
WHERE file_id <> ''
