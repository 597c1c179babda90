-- uses: current_opportunities
WITH ranked AS (
    SELECT o.*,
        row_number() OVER (ORDER BY opportunity_score DESC, current_min_per_g, row_no) AS score,
        row_number() OVER (ORDER BY current_min_per_g, row_no) AS per_gram,
        row_number() OVER (ORDER BY valor_minimo DESC, row_no) AS price,
        row_number() OVER (ORDER BY peso_g DESC, row_no) AS weight,
        row_number() OVER (ORDER BY data_inicio_norm, row_no) AS "date"
    FROM current_opportunities o JOIN (SELECT row_no, descricao FROM current_catalog) USING (row_no)
    WHERE data_inicio_norm >= '2026-05-22' AND data_fim_norm <= '2026-06-20' AND material = 'ouro'
        AND gold_purity IN ('999 / 24k', '986', '900', '750 / 18k') AND valor_minimo BETWEEN 0 AND 999999
        AND coalesce(peso_g, 0) >= 0 AND coalesce(current_min_per_g, 0) <= 700
        AND NOT regexp_matches(upper(descricao), 'RELÓGIO|METAL NÃO NOBRE')
)
SELECT sort_by, lot_rank::INT AS lot_rank, row_no, lote, uf, cidade, data_inicio_norm, gold_purity, valor_minimo,
    peso_g,
    current_min_per_g, opportunity_score
FROM ranked UNPIVOT (lot_rank FOR sort_by IN (score, per_gram, price, weight, "date"))
WHERE lot_rank <= 800
