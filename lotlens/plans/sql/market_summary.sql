-- uses: build_current_lots, build_historical_lots
SELECT lots_in_vitrine, winning_rows, buyer_count, auction_count, current_offer_value, lance_total,
    current_median_min_per_g, median_premium, avg_ratio, median_total_per_g, active_states, active_cities,
    current_weight_kg, min_history_date, max_history_date, min_current_date, max_current_date
FROM (SELECT count(*) AS lots_in_vitrine, coalesce(sum(valor_minimo), 0) AS current_offer_value,
          median(minimo_por_g) AS current_median_min_per_g, count(DISTINCT uf) AS active_states,
          count(DISTINCT cidade) AS active_cities, sum(peso_g) / 1000 AS current_weight_kg,
          min(data_inicio_norm) AS min_current_date, max(data_fim_norm) AS max_current_date
      FROM build_current_lots)
POSITIONAL JOIN (
    SELECT count(*) AS winning_rows, count(DISTINCT cpf_cnpj_mascarado) AS buyer_count,
        count(DISTINCT auction_key) AS auction_count, coalesce(sum(lance), 0) AS lance_total,
        median(premium_vs_minimo) AS median_premium, avg(ratio) AS avg_ratio, median(total_por_g) AS median_total_per_g
    FROM build_lances)
POSITIONAL JOIN (
    SELECT min(coalesce(auction_date, catalog_date)) AS min_history_date,
        max(coalesce(auction_date, catalog_date)) AS max_history_date
    FROM build_historical_lots)
