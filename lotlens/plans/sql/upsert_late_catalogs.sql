-- uses: newest_offers, parse_catalogs, decode_file_ids
WITH candidates AS (
    SELECT auction, lote, issued, contrato, descricao, valor_minimo, peso_g, true AS was_stored FROM newest_offers
    UNION ALL BY NAME
    SELECT stem AS auction, issued, parse_catalogs.*, false AS was_stored
    FROM parse_catalogs JOIN decode_file_ids ON name = path
    WHERE path LIKE 'resultados/%' AND file_id IS NOT NULL
)
SELECT auction, lote, issued, contrato, descricao, valor_minimo, peso_g,
    CASE WHEN was_stored THEN 'kept'
         WHEN bool_or(was_stored) OVER (PARTITION BY auction, lote) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY auction, lote ORDER BY issued DESC, was_stored DESC, path DESC, seq DESC) = 1
