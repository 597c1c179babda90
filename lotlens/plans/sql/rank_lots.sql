-- uses: appraised_lots
WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY score_basico DESC, spread_objetivo_vs_spot DESC, custo_objetivo_por_g_fino DESC,
            row_no) AS score,
        row_number() OVER (ORDER BY spread_objetivo_vs_spot DESC, score_basico DESC, custo_objetivo_por_g_fino DESC,
            row_no) AS spread,
        row_number() OVER (ORDER BY custo_objetivo_por_g_fino, score_basico DESC, row_no) AS "cost-fino",
        row_number() OVER (ORDER BY valor_minimo, row_no) AS "value",
        row_number() OVER (ORDER BY peso_g DESC, row_no) AS weight,
        row_number() OVER (ORDER BY lote, row_no) AS lot
    FROM appraised_lots
    WHERE origin = 'current'
)
SELECT sort_by, lot_rank::INT AS lot_rank, row_no, lote, valor_minimo, peso_g, score_basico,
    spread_objetivo_vs_spot, custo_objetivo_por_g_fino
FROM ranked UNPIVOT (lot_rank FOR sort_by IN (score, spread, "cost-fino", "value", weight, lot))
WHERE lot_rank <= 100
