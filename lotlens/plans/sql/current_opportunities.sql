-- uses: build_current_lots, expected_bids, score_opportunities
SELECT row_no, lote, contrato, uf, cidade, data_inicio_norm, data_fim_norm, valor_minimo, peso_g, material, gold_purity,
    item_type, gem_group, expected_ratio, expected_bid, current_min_per_g, clean_gold_flag, opportunity_score,
    concat(uf, ' ', cidade, ' lote ', lote, ' contrato ', contrato) AS listing_lookup_text
FROM build_current_lots JOIN expected_bids USING (row_no) JOIN score_opportunities USING (row_no)
WHERE data_fim_norm >= DATE '2026-05-22'
