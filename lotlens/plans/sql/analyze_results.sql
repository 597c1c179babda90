-- uses: parse_catalogs, parse_results, decode_file_ids
WITH latest AS (
    FROM parse_catalogs JOIN decode_file_ids ON name = path
    WHERE path LIKE 'resultados/%'
    QUALIFY row_number() OVER (PARTITION BY first_prefix, lote ORDER BY first_stamp DESC NULLS FIRST, path DESC,
        seq DESC) = 1
)
SELECT r.path, r.seq, d.first_prefix AS auction_key, cpf_cnpj_mascarado, r.lote, lance, total, c.path AS catalog_path,
    contrato, descricao, valor_minimo, peso_g, lance / nullif(valor_minimo, 0) - 1 AS premium_vs_minimo,
    lance / nullif(peso_g, 0) AS lance_por_g, total / nullif(peso_g, 0) AS total_por_g
FROM parse_results r
JOIN decode_file_ids d ON d.name = r.path
LEFT JOIN latest c ON c.first_prefix IS NOT DISTINCT FROM d.first_prefix AND c.lote = r.lote
WHERE r.path LIKE 'resultados/%'
