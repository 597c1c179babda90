-- uses: newest_offers, issued_bids
WITH sales AS (
    SELECT auction, lote, lance, cpf_cnpj_mascarado AS buyer
    FROM issued_bids
    QUALIFY row_number() OVER (PARTITION BY auction, lote ORDER BY lance DESC, row_no) = 1
)
SELECT auction, count(*) AS lots, count(lance) AS sold_lots, sold_lots / lots AS sale_rate,
    coalesce(sum(valor_minimo), 0) AS reserve_total, coalesce(sum(lance), 0) AS lance_total,
    median(lance / nullif(valor_minimo, 0)) AS median_ratio, count(DISTINCT buyer) AS buyers,
    max(spent) FILTER (buyer IS NOT NULL) / nullif(lance_total, 0) AS top_buyer_share
FROM (SELECT *, sum(lance) OVER (PARTITION BY auction, buyer) AS spent
    FROM newest_offers LEFT JOIN sales USING (auction, lote))
GROUP BY auction
