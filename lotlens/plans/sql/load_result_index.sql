-- uses: named_payloads
WITH auctions AS (
    SELECT payload_path, uf, codigo_cidade, unnest(items) AS auction, generate_subscripts(items, 1) AS place
    FROM (SELECT *, if(json_type(parsed) = 'OBJECT', [parsed], json_extract(parsed, '$[*]')) AS items
        FROM named_payloads)
), listed AS (
    SELECT *,
        json_extract(if(json_type(auction, 'arquivosPublicados') = 'VARCHAR',
            try_cast(replace(auction ->> 'arquivosPublicados', '''', '"') AS JSON),
            json_extract(auction, 'arquivosPublicados')), '$[*]') AS entries,
        [try_strptime(coalesce(nullif(regexp_extract(t, '\d{4}-\d\d-\d\d'), ''), regexp_extract(t, '\d\d/\d\d/\d{4}')),
                      ['%Y-%m-%d', '%d/%m/%Y'])::DATE
         FOR t IN [[v FOR v IN auction ->> ['dtInicio', 'dataInicio', 'inicioLance'] IF v <> ''][1],
                   [v FOR v IN auction ->> ['dtFim', 'dataFim', 'fimLance'] IF v <> ''][1]]] AS dates
    FROM auctions
)
SELECT regexp_extract([v FOR v IN entry ->> ['nome', 'documento', 'arquivo'] IF v <> ''][1], '\d{20,}') AS file_id,
    [v FOR v IN entry ->> ['tipoArquivo', 'tipo', 'descricao'] IF v <> ''][1] AS tipo_arquivo,
    [v FOR v IN auction ->> ['coLeilao', 'co_leilao'] IF v <> ''][1] AS co_leilao,
    dates[1] AS dt_inicio, dates[2] AS dt_fim, nullif(auction ->> 'codigoCentralizadora', '') AS codigo_centralizadora,
    nullif(auction ->> 'noUnidade', '') AS no_unidade, uf, codigo_cidade, payload_path AS resultados_json_path
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_place FROM listed)
WHERE file_id <> ''
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY payload_path, place, entry_place) = 1
