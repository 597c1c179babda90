-- uses: parse_catalogs, parse_results, decode_file_ids
SELECT c.path AS catalog_path, c.seq AS catalog_seq, r.path AS result_path, r.seq AS result_seq, lote, contrato,
    valor_minimo, cpf_cnpj_mascarado, lance, total, r.seq IS NOT NULL AS vendido,
    lance / nullif(valor_minimo, 0) - 1 AS agio_vs_minimo
FROM (FROM parse_catalogs JOIN decode_file_ids ON name = path) c
LEFT JOIN (FROM parse_results JOIN decode_file_ids ON name = path) r USING (stem, lote)
