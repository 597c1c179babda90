SELECT CASE WHEN premium <= 0.05e0 THEN '00 <= 5%' WHEN premium <= 0.1e0 THEN '01 <= 10%'
            WHEN premium <= 0.2e0 THEN '02 <= 20%' WHEN premium <= 0.5e0 THEN '03 <= 50%'
            WHEN premium <= 1 THEN '04 <= 100%' ELSE '05 > 100%' END AS premium_band,
    count(*) AS lots, sum(lance) AS lance_total, median(total / nullif(peso_g, 0)) AS median_total_per_g
FROM (SELECT *, lance / nullif(valor_minimo, 0) - 1 AS premium FROM winning_bids)
GROUP BY ALL
