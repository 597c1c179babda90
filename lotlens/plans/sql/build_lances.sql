-- uses: labelled_bids, file_auctions
SELECT row_no, file_id AS result_file_id, auction_key, auction_date, uf, cidade, co_leilao, cpf_cnpj_mascarado, lote,
    coalesce(contrato, '') AS contrato, descricao, lance, total, valor_minimo, peso_g, premium_vs_minimo,
    1 + premium_vs_minimo AS ratio, lance_por_g, total_por_g,
    material, gold_purity, item_type, gem_group, defect_status, price_band, weight_band
FROM labelled_bids JOIN file_auctions ON name = source_file_resultado
