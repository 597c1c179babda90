-- uses: lot_classes
SELECT row_no, price_band, weight_band, if(valor_minimo IS NULL, 'sem preco', price_band) AS price_label,
    if(peso_g IS NULL, 'sem peso', weight_band) AS weight_label
FROM catalog_lots JOIN lot_classes USING (row_no)
WHERE origin = 'past'
