-- uses: build_lances
SELECT coalesce(uf, 'NA') AS uf, count(DISTINCT (auction_key, lote)) AS lots, sum(lance) AS lance_total,
    median(total_por_g) AS median_total_per_g, avg(ratio) AS avg_ratio, count(DISTINCT cpf_cnpj_mascarado) AS buyers
FROM build_lances
GROUP BY ALL
