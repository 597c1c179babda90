WITH RECURSIVE reached AS (
    SELECT path, try_cast(body AS JSON) AS node, []::BIGINT[] AS route FROM listing_snapshots
    UNION ALL
    SELECT reached.path, member.value,
        list_append(route, coalesce(list_position(['lotes', 'itens', 'items', 'data', 'results'], member.key),
            10 + member.id::BIGINT))
    FROM reached, json_each(node) member
    WHERE json_type(node) = 'OBJECT'
), found AS (
    SELECT path, arg_min(json_extract(node, '$[*]'), route) AS items,
        regexp_extract(path, '(?:^|/)([A-Z]{2})_(\d+)_(\d{4}-\d\d-\d\d)\.json$', ['uf', 'city', 'day']) AS named
    FROM reached
    WHERE json_type(node) = 'ARRAY' AND list_distinct(json_type(node, '$[*]')) = ['OBJECT']
    GROUP BY path
)
SELECT path, generate_subscripts(items, 1)::INT AS seq, unnest(items) AS item,
    nullif(named.uf, '') AS source_uf, nullif(named.city, '') AS source_codigo_cidade, nome AS source_cidade,
    nullif(named.day, '') AS source_data_inicio, nullif(named.day, '') AS source_data_fim
FROM found LEFT JOIN cities ON codigo = nullif(named.city, '')
