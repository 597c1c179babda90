-- uses: file_auctions
SELECT DISTINCT * EXCLUDE (name, valid_stamp)
FROM file_auctions
WHERE file_id IS NOT NULL
    AND name IN (SELECT pdf_path FROM catalog_lots UNION SELECT source_file_resultado FROM winning_bids)
