-- uses: rejected_catalogs
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY place))::INT AS seq,
    lote, contrato, descricao, valor_minimo, peso_g
FROM catalog_blocks ANTI JOIN rejected_catalogs USING (path)
