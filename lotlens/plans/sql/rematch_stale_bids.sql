-- uses: issued_bids, newest_offers
SELECT b.row_no, if(b.contrato IS NULL AND b.valor_minimo IS NULL AND b.peso_g IS NULL, 'unmatched', 'outdated')
    AS reason,
    b.valor_minimo AS old_valor_minimo, c.row_no AS catalog_row_no, c.contrato, c.valor_minimo, c.peso_g,
    lance / nullif(c.valor_minimo, 0) - 1 AS premium_vs_minimo
FROM issued_bids b JOIN newest_offers c USING (auction, lote)
WHERE b.contrato IS DISTINCT FROM c.contrato OR b.valor_minimo IS DISTINCT FROM c.valor_minimo
    OR b.peso_g IS DISTINCT FROM c.peso_g
