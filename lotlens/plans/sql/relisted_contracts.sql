-- uses: newest_offers, issued_bids
SELECT contrato, (row_number() OVER offers)::INT AS offer_no, auction, lote, issued, valor_minimo,
    lag(valor_minimo) OVER offers AS previous_valor_minimo,
        valor_minimo / nullif(previous_valor_minimo, 0) AS reserve_ratio,
    EXISTS (FROM issued_bids b WHERE b.auction = o.auction AND b.lote = o.lote) AS sold
FROM newest_offers o
WHERE contrato IN (SELECT contrato FROM newest_offers GROUP BY contrato HAVING count(DISTINCT auction) > 1)
WINDOW offers AS (PARTITION BY contrato ORDER BY issued, auction, lote)
