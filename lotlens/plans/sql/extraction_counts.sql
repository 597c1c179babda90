-- uses: parse_catalogs, parse_results
SELECT path, pages,
    (SELECT count(*) FROM parse_catalogs c WHERE c.path = d.path) AS catalog_rows,
    (SELECT count(*) FROM parse_results r WHERE r.path = d.path) AS result_rows,
    path IN (SELECT path FROM rejected_catalogs) AS catalog_failed,
    path IN (SELECT path FROM rejected_reports) AS result_failed
FROM document_texts d
