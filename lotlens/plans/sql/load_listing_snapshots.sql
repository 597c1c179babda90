-- uses: snapshot_records
SELECT path, seq, item ->> 'id' AS id, item ->> 'numeroDolote' AS numero_do_lote, item ->> 'nuContrato' AS nu_contrato,
    item ->> 'valor' AS valor, item ->> 'catalogo' AS catalogo, item ->> 'urlImagemFrente' AS url_imagem_frente,
    COLUMNS('^source_')
FROM snapshot_records
