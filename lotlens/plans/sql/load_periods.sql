-- uses: list_responses
WITH windows AS (
    SELECT response_no, generate_subscripts(items, 1)::INT AS seq, uf, cidade, codigo_cidade, unnest(items) AS item
    FROM list_responses
    WHERE endpoint = 'periodos'
), dated AS (
    SELECT *,
        [try_strptime(coalesce(nullif(regexp_extract(t, '\d\d/\d\d/\d{4}'), ''), regexp_extract(t, '\d{4}-\d\d-\d\d')),
                      ['%Y-%m-%d', '%d/%m/%Y'])::DATE
         FOR t IN [
            [v FOR v IN item ->> ['inicioLance', 'dataInicioLance', 'dataInicio', 'dtInicio', 'inicio', 'data_inicio']
                IF v <> ''][1],
            [v FOR v IN item ->> ['fimLance', 'dataFimLance', 'dataFim', 'dtFim', 'fim', 'data_fim'] IF v <> ''][1]]]
                AS dates
    FROM windows
)
SELECT response_no, seq, uf, cidade, codigo_cidade, dates[1] AS data_inicio, coalesce(dates[2], dates[1]) AS data_fim
FROM dated
WHERE dates[1] IS NOT NULL
