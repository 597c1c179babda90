-- uses: parse_catalogs
SELECT file_id, tipo, path,
    CASE WHEN path NOT IN (SELECT path FROM document_pages) THEN 'missing'
         WHEN path IN (SELECT path FROM rejected_catalogs) THEN 'error'
         WHEN count(seq) = 0 THEN 'no_catalog_rows'
         ELSE 'parsed' END AS status,
    count(seq) AS lot_rows, sum(valor_minimo) AS reserve_total
FROM file_manifest LEFT JOIN parse_catalogs USING (path)
GROUP BY file_id, tipo, path
