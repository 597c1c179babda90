-- uses: list_responses
WITH states AS (
    SELECT upper(coalesce(nullif(item ->> 'sigla', ''), nullif(item ->> 'siglaUf', ''), nullif(item ->> 'uf', '')))
        AS state
    FROM (SELECT unnest(arg_max(items, response_no)) AS item FROM list_responses WHERE endpoint = 'ufs')
), answers AS (
    SELECT upper(uf) AS source_uf, max(response_no) AS newest, arg_max(items, response_no) AS items
    FROM list_responses
    WHERE endpoint = 'cidades' AND upper(uf) IN (SELECT state FROM states)
    GROUP BY ALL
), fresh AS (
    SELECT item ->> 'codigo' AS codigo, item ->> 'nome' AS nome, item ->> 'siglaUf' AS sigla_uf, source_uf
    FROM (SELECT source_uf, newest, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM answers)
    WHERE codigo <> ''
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY newest DESC, place DESC) = 1
)
SELECT *, 'unseen' AS outcome FROM cities ANTI JOIN fresh USING (codigo)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN cities USING (codigo)
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM cities)
UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM cities) SEMI JOIN cities USING (codigo)
