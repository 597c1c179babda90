-- uses: snapshot_records
SELECT 'csv' AS origin, '' AS path, row_no AS seq, id, numero_do_lote, nu_contrato, valor, catalogo, url_imagem_frente,
    source_uf AS uf, source_cidade AS cidade, source_codigo_cidade AS codigo_cidade,
    coalesce(data_inicio, source_data_inicio) AS data_inicio, coalesce(data_fim, source_data_fim) AS data_fim
FROM listings
UNION ALL
SELECT 'snapshot', path, seq, item ->> 'id', item ->> 'numeroDolote', item ->> 'nuContrato', item ->> 'valor',
    item ->> 'catalogo', item ->> 'urlImagemFrente',
    coalesce(item ->> 'uf', item ->> 'siglaUf', source_uf),
    coalesce(item ->> 'cidade', item ->> 'nome_cidade', item ->> 'nomeCidade', item ->> 'nome', source_cidade),
    coalesce(item ->> 'codigo_cidade', item ->> 'codigoCidade', item ->> 'codigo', source_codigo_cidade),
    coalesce(item ->> 'data_inicio', item ->> 'dataInicio', item ->> 'dataInicioLance', item ->> 'inicioLance',
        source_data_inicio),
    coalesce(item ->> 'data_fim', item ->> 'dataFim', item ->> 'dataFimLance', item ->> 'fimLance', source_data_fim)
FROM snapshot_records
