-- uses: appraised_lots
SELECT c.*, l.row_no AS listing_row_no, sg_uf, de_local_endereco, no_centralizadora,
    upper(concat(descricao, ' ', de_contrato, ' ', de_local_endereco, ' ', no_centralizadora)) AS searched
FROM appraised_lots c LEFT JOIN listings l ON numero_do_lote = lote
WHERE origin = 'current'
