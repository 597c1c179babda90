-- uses: labelled_catalog
SELECT dimension, segment, count(*) AS lots, sum(valor_minimo) AS offer_value, median(minimo_por_g) AS median_min_per_g,
    sum(peso_g) / 1000 AS weight_kg
FROM labelled_catalog UNPIVOT (segment FOR dimension IN (material, item_type, gold_purity))
GROUP BY ALL
