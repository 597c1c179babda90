-- uses: labelled_bids
SELECT dimension, segment, count(*) AS lots, avg(ratio) AS avg_ratio, median(ratio) AS median_ratio,
    avg(premium_vs_minimo) AS avg_premium, median(total_por_g) AS median_total_per_g
FROM labelled_bids UNPIVOT (segment FOR dimension IN (material, item_type, gold_purity))
GROUP BY ALL
HAVING lots >= 5
