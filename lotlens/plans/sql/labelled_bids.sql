-- uses: lot_classes
SELECT * EXCLUDE (origin), lance / nullif(valor_minimo, 0) AS ratio, ratio - 1 AS premium_vs_minimo,
    lance / nullif(peso_g, 0) AS lance_por_g, total / nullif(peso_g, 0) AS total_por_g
FROM winning_bids JOIN lot_classes USING (row_no)
WHERE origin = 'bid'
