-- uses: premium_by_segment, geography, current_value_by_segment
WITH charts AS (
    SELECT replace(dimension, 'item_', '') || '_ratio' AS chart, segment, avg_ratio AS measure, lots
    FROM premium_by_segment
    WHERE dimension <> 'gold_purity'
    UNION ALL SELECT 'state_ratio', uf, avg_ratio, lots FROM geography
    UNION ALL SELECT 'type_offer', segment, offer_value, lots FROM current_value_by_segment
        WHERE dimension = 'item_type'
)
SELECT chart, (row_number() OVER (PARTITION BY chart ORDER BY round(measure, 6) DESC, segment))::INT AS segment_rank,
    segment, measure, lots
FROM charts
QUALIFY segment_rank <= if(chart = 'type_offer', 12, 15)
