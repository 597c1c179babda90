-- uses: load_result_index
SELECT file_id, row_no AS log_row_no, coalesce(l.uf, i.uf) AS uf, cidade,
    coalesce(l.codigo_cidade, i.codigo_cidade) AS codigo_cidade, file_name, download_ok, path,
    tipo_arquivo, co_leilao, dt_inicio, dt_fim, codigo_centralizadora
FROM (SELECT * REPLACE (nullif(regexp_extract(file_id, '\d{20,}'), '') AS file_id) FROM download_log) l
FULL JOIN load_result_index i USING (file_id)
