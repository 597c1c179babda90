WITH named AS (
    SELECT row_no, tipo, file_id FROM listings UNPIVOT (file_id FOR tipo IN (edital, catalogo))
    UNION ALL
    SELECT row_no, coalesce([v FOR v IN item ->> ['tipoArquivo', 'tipo', 'descricao'] IF v <> ''][1],
        'arquivo_publicado'),
        [v FOR v IN item ->> ['nome', 'id', 'arquivo'] IF v <> ''][1]
    FROM (SELECT row_no, unnest(json_extract(try_cast(replace(arquivos_publicados, '''', '"') AS JSON), '$[*]')) AS item
          FROM listings)
), placed AS (
    SELECT *, 'ativos/pdf/' || regexp_replace(tipo, '[^A-Za-z0-9_.-]+', '_', 'g') || '/' || file_id || '.pdf' AS path
    FROM named
    WHERE file_id <> ''
)
SELECT min(row_no) AS first_row_no, tipo, file_id, source_uf AS uf, source_cidade AS cidade,
    source_codigo_cidade AS codigo_cidade, source_data_inicio AS data_inicio, source_data_fim AS data_fim,
    numero_do_lote AS lote, nu_contrato AS contrato, path IN (SELECT path FROM document_pages) AS download_ok, path
FROM placed JOIN listings USING (row_no)
GROUP BY ALL
