-- uses: lot_classes
SELECT * EXCLUDE (origin), valor_minimo / nullif(peso_g, 0) AS minimo_por_g
FROM current_catalog JOIN lot_classes USING (row_no)
WHERE origin = 'current'
