-- uses: normalize_listing_text, parse_listing_amounts
WITH printed AS (
    SELECT row_no, valor_minimo, regexp_replace(upper(lote), '[^A-Z0-9]', '', 'g') AS lot_key,
        regexp_replace(upper(contrato), '[^A-Z0-9]', '', 'g') AS contract_key
    FROM current_catalog
    QUALIFY row_number() OVER (PARTITION BY lot_key, contract_key ORDER BY right(history_file_id, 14) DESC,
        row_no DESC) = 1
), shown AS (
    SELECT row_no, valor_num, lot_key, contract_key
    FROM listings JOIN normalize_listing_text USING (row_no) JOIN parse_listing_amounts USING (row_no)
    QUALIFY row_number() OVER (PARTITION BY lot_key, contract_key ORDER BY fetched_at DESC, row_no DESC) = 1
)
SELECT lot_key, contract_key, valor_minimo, valor_num,
    CASE WHEN shown.row_no IS NULL THEN 'catalog_only' WHEN printed.row_no IS NULL THEN 'listing_only'
         WHEN valor_minimo IS NULL OR valor_num IS NULL THEN 'unreadable'
         WHEN abs(valor_minimo - valor_num) < 0.005 THEN 'same' ELSE 'differs' END AS status
FROM printed FULL JOIN shown USING (lot_key, contract_key)
WHERE lot_key <> '' AND contract_key <> ''
