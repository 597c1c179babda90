-- uses: build_current_lots, price_lots, labelled_bids
WITH offers AS (
    SELECT row_no, lot.lote, lot.contrato, gold_purity, lot.valor_minimo, lot.peso_g * spot_por_g_teor AS metal_value
    FROM build_current_lots lot JOIN price_lots USING (row_no) JOIN current_catalog USING (row_no)
    WHERE data_fim_norm >= DATE '2026-05-22'
    QUALIFY row_number() OVER (
        PARTITION BY lot.lote, lot.contrato ORDER BY right(history_file_id, 14) DESC, row_no DESC) = 1
), rates AS (
    SELECT gold_purity, bid_markup, count(*) FILTER (premium_vs_minimo <= bid_markup) / count(*) AS win_rate
    FROM (SELECT *, unnest([0.05e0, 0.1e0, 0.2e0, 0.5e0, 1e0]) AS bid_markup FROM labelled_bids)
    GROUP BY ALL
), options AS (
    SELECT row_no, bid_markup, valor_minimo * (1 + bid_markup) AS bid, bid * 1.06e0 AS cost, win_rate,
        win_rate * (metal_value - cost) AS expected_gain
    FROM offers JOIN rates USING (gold_purity)
    WHERE metal_value > 0 AND valor_minimo > 0
), planned AS (
    SELECT *, row_number() OVER by_return AS plan_rank, sum(cost) OVER by_return AS running_cost
    FROM (SELECT DISTINCT ON (row_no) * FROM options WHERE expected_gain > 0 ORDER BY expected_gain DESC, bid_markup)
    WINDOW by_return AS (ORDER BY expected_gain / cost DESC, row_no)
)
SELECT offers.*,
    CASE WHEN plan_rank > 0 THEN 'bid' WHEN metal_value > 0 AND valor_minimo > 0 THEN 'pass' ELSE 'unvalued' END
        AS decision,
    planned.* EXCLUDE (row_no)
FROM offers LEFT JOIN planned ON offers.row_no = planned.row_no
