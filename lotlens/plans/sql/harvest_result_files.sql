-- uses: named_payloads
WITH mentioned AS (
    SELECT DISTINCT payload_path,
        [v FOR v IN node.value ->> ['documento', 'file_id', 'arquivo', 'nome'] IF v <> ''][1] AS file_id,
        [v FOR v IN node.value ->> ['nome', 'nomeArquivo', 'tipoArquivo', 'descricao', 'tipo'] IF v <> ''][1]
            AS file_name,
        uf, codigo_cidade, data_inicio, data_fim
    FROM named_payloads, json_tree(parsed) node
    WHERE node.type = 'OBJECT'
)
SELECT m.*, 'resultados/pdf/' || file_id || '_' || regexp_replace(file_name, '[^A-Za-z0-9_.-]+', '_', 'g') || '.pdf'
    AS target_path,
    count(row_no) AS failed_attempts
FROM mentioned m LEFT JOIN download_log USING (file_id, file_name)
WHERE regexp_full_match(file_id, '\d{20,}') AND file_name IS NOT NULL
GROUP BY ALL
HAVING bool_or(download_ok) IS NOT TRUE
