SELECT c.row_no, l.row_no AS listing_row_no, lote, contrato, valor_minimo, nu_contrato, valor, catalogo,
    url_imagem_capa, l.row_no IS NOT NULL AS visivel_na_vitrine
FROM current_catalog c LEFT JOIN listings l ON numero_do_lote = lote
