-- uses: issued_lots, issued_bids
SELECT auction, lote, count(row_no) AS bid_rows, max(lance) AS best_lance,
    CASE WHEN bid_rows > 0 THEN 'vendido' WHEN auction IN (SELECT auction FROM issued_bids) THEN 'nao vendido'
         ELSE 'sem resultado coletado' END AS sale_status
FROM (SELECT DISTINCT auction, lote FROM issued_lots) LEFT JOIN issued_bids USING (auction, lote)
GROUP BY auction, lote
