-- uses: newest_offers
SELECT auction, lote, issued,
    (SELECT min(l.issued) FROM issued_lots l WHERE l.auction = o.auction AND l.lote = o.lote) AS first_issued,
    row_no, contrato, descricao, valor_minimo, peso_g
FROM newest_offers o
