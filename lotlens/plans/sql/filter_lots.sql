-- uses: listed_lots
WITH tested AS (
    SELECT *,
        upper(sg_uf) IN ('SP', 'MG', 'RJ') AND de_local_endereco ILIKE '%centro%'
            AND regexp_matches(lower(no_centralizadora), 'lagoa|ribeirão|alto')
            AND valor_minimo BETWEEN 500 AND 20000 AND peso_g BETWEEN 3 AND 100 AS regional,
        tipo_lote IN ('moeda', 'barra')
            AND list_min([abs(teor_detectado - wanted) FOR wanted IN [0.999e0, 0.986e0, 0.917e0, 0.9e0]]) < 0.0001
            AND score_basico >= 4 AND spread_objetivo_vs_spot >= 0.1e0 AND custo_objetivo_por_g_fino <= 640 AS bullion,
        listing_row_no IS NULL AND peso_g >= 20 AS heavy_unlisted
    FROM listed_lots
)
SELECT profile, row_no, listing_row_no, lote, valor_minimo, peso_g, score_basico
FROM tested UNPIVOT (met FOR profile IN (regional, bullion, heavy_unlisted))
WHERE met
