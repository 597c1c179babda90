-- uses: latest_lot_version, build_lances
WITH concluded AS (
    SELECT auction_key FROM build_lances
    UNION SELECT metadata_key FROM keyed_result_index
    WHERE metadata_key IS NOT NULL AND regexp_matches(tipo_arquivo, '(?i)resultado|cpf|cnpj')
)
SELECT v.row_no, b.row_no AS bid_row_no, v.auction_key, v.lote, coalesce(v.contrato, '') AS contrato, v.descricao,
    v.valor_minimo, v.peso_g, f.uf, f.cidade, f.co_leilao, f.auction_date AS catalog_date, k.* EXCLUDE (origin, row_no),
    cpf_cnpj_mascarado, lance, total, premium_vs_minimo, total_por_g, b.auction_date, b.row_no IS NOT NULL AS sold,
    r.auction_key IS NOT NULL AS auction_has_results,
    CASE WHEN sold THEN 'vendido' WHEN auction_has_results THEN 'nao vendido' ELSE 'sem resultado coletado' END
        AS sale_status
FROM latest_lot_version v
JOIN catalog_lots c ON c.row_no = v.row_no
JOIN file_auctions f ON f.name = c.pdf_path
JOIN lot_classes k ON k.row_no = v.row_no AND k.origin = 'past'
LEFT JOIN build_lances b ON b.auction_key = v.auction_key AND b.lote = v.lote
LEFT JOIN concluded r ON r.auction_key = v.auction_key
