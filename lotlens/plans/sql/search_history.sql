-- uses: build_historical_lots
WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY valor_minimo DESC, row_no, bid_row_no) AS price,
        row_number() OVER (ORDER BY premium_vs_minimo, row_no, bid_row_no) AS premium,
        row_number() OVER (ORDER BY total_por_g, row_no, bid_row_no) AS per_gram,
        row_number() OVER (ORDER BY data DESC, row_no, bid_row_no) AS "date"
    FROM (SELECT *, coalesce(auction_date, catalog_date) AS data FROM build_historical_lots)
    WHERE data BETWEEN '2025-03-01' AND '2026-03-31' AND uf IN ('SP', 'MG', 'RJ') AND upper(descricao) LIKE '%AN_%OURO%'
        AND coalesce(premium_vs_minimo, 0) <= 5 AND coalesce(peso_g, 3) >= 3 AND coalesce(valor_minimo, 0) BETWEEN 0
            AND 20000
)
SELECT sort_by, lot_rank::INT AS lot_rank, row_no, bid_row_no, uf, cidade, data, co_leilao, lote, contrato, item_type,
    material, gold_purity, gem_group, valor_minimo, lance, total, peso_g, premium_vs_minimo, total_por_g, sold,
    sale_status, auction_has_results, descricao
FROM ranked UNPIVOT (lot_rank FOR sort_by IN (price, premium, per_gram, "date"))
WHERE lot_rank <= 3000
