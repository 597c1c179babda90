-- uses: labelled_catalog, labelled_bids
SELECT row_no, expected_material_ratio, expected_type_ratio, expected_purity_ratio,
    (expected_material_ratio + expected_type_ratio + expected_purity_ratio) / 3 AS expected_ratio,
    valor_minimo * expected_ratio AS expected_bid
FROM (
    SELECT *,
        coalesce((SELECT median(ratio) FROM labelled_bids b WHERE b.material = c.material), 1.5)
            AS expected_material_ratio,
        coalesce((SELECT median(ratio) FROM labelled_bids b WHERE b.item_type = c.item_type), 1.5)
            AS expected_type_ratio,
        coalesce((SELECT median(ratio) FROM labelled_bids b WHERE b.gold_purity = c.gold_purity), 1.5)
            AS expected_purity_ratio
    FROM labelled_catalog c
)
