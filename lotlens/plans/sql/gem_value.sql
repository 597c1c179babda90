-- uses: labelled_bids
SELECT if(gem_group = 'sem gemas', gem_group, 'com gemas') AS gem_bucket, count(*) AS lots,
    median(valor_minimo / nullif(peso_g, 0)) AS median_min_per_g, median(total_por_g) AS median_total_per_g,
    avg(ratio) AS avg_ratio
FROM labelled_bids
GROUP BY ALL
