-- uses: labelled_catalog, document_inventory
SELECT attribute, label, count(*) AS frequency,
    (row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, label))::INT AS label_rank
FROM (SELECT attribute, label FROM labelled_catalog UNPIVOT (label FOR attribute IN (price_band, weight_band))
      UNION ALL SELECT 'detected_type', detected_type FROM document_inventory)
GROUP BY attribute, label
