-- uses: parse_listing_amounts, labelled_bids
WITH benchmarks AS (
    SELECT gold_purity, median(total_por_g) AS benchmark_per_g
    FROM labelled_bids
    WHERE peso_g > 0 AND gold_purity <> 'sem ouro'
    GROUP BY gold_purity
    HAVING count(*) >= 5
)
SELECT DISTINCT id, valor_num, peso_g, gold_purity, valor_num * 1.06e0 / peso_g AS cost_per_g, benchmark_per_g
FROM listings JOIN parse_listing_amounts USING (row_no) JOIN lot_classes USING (row_no)
    JOIN benchmarks USING (gold_purity)
WHERE origin = 'listing' AND id IS NOT NULL AND valor_num > 0 AND peso_g > 0 AND cost_per_g <= 0.6e0 * benchmark_per_g
