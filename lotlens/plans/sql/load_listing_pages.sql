WITH pages AS (
    SELECT *, try_cast(body AS JSON) AS parsed
    FROM api_responses
    WHERE endpoint = 'vitrine' AND pagina IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, pagina ORDER BY response_no DESC) = 1
), longest AS (
    SELECT search_id, pagina, uf, cidade, codigo_cidade, json_extract(node.value, '$[*]') AS items
    FROM pages, json_tree(parsed) node
    WHERE search_id NOT IN (SELECT search_id FROM pages WHERE parsed IS NULL)
        AND node.type = 'ARRAY' AND json_type(node.value, '$[0]') = 'OBJECT'
        AND NOT regexp_matches(node.fullkey, '\[([5-9]|\d\d+)\]')
    QUALIFY row_number() OVER (PARTITION BY search_id, pagina ORDER BY len(items) DESC, node.id) = 1
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY pagina, place))::INT AS seq, pagina,
    item ->> 'id' AS id, item ->> 'numeroDolote' AS numero_do_lote, item ->> 'nuContrato' AS nu_contrato,
    item ->> 'valor' AS valor, item ->> 'deContrato' AS de_contrato,
    uf AS source_uf, cidade AS source_cidade, codigo_cidade AS source_codigo_cidade
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM longest)
WHERE json_type(item) = 'OBJECT'
