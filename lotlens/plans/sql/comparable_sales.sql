-- uses: labelled_catalog, labelled_bids
SELECT c.row_no, count(b.row_no) AS comparables, avg(b.total_por_g) AS avg_total_per_g,
    avg_total_per_g * c.peso_g AS estimated_total
FROM labelled_catalog c
LEFT JOIN labelled_bids b
    ON b.material = c.material AND b.gold_purity = c.gold_purity AND b.item_type = c.item_type
    AND b.peso_g > 0 AND b.peso_g BETWEEN 0.9e0 * c.peso_g AND 1.1e0 * c.peso_g
GROUP BY c.row_no, c.peso_g
