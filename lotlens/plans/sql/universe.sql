-- uses: market_summary
SELECT (SELECT count(*) FROM build_historical_lots) AS historical_catalog_lots, lots_in_vitrine AS current_lots,
    winning_rows AS arrematacoes, buyer_count AS compradores, auction_count AS leiloes,
    (SELECT count(DISTINCT uf) FROM build_lances) AS historical_states,
    (SELECT count(DISTINCT cidade) FROM build_lances) AS historical_cities,
    (SELECT sum(lance) FROM build_lances) AS historical_lance_total,
    (SELECT sum(valor_minimo) FROM build_current_lots) AS current_offer_value,
    current_weight_kg, current_median_min_per_g, COLUMNS('_date$')
FROM market_summary
