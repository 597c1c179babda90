SELECT *, regexp_extract(pdf_path, '\d{20,}') AS file_id, file_id[:-15] AS auction, right(file_id, 14) AS issued
FROM catalog_lots
WHERE file_id <> ''
