-- uses: distinct_pages
WITH lines AS (
    SELECT path, page, generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(lines), '[\s\v\x{85}\pZ]+', ' ', 'g') AS line
    FROM (SELECT path, page, regexp_split_to_array(text, '[\r\n]') AS lines FROM distinct_pages)
), named AS (
    SELECT path, page, place,
        last_value(nullif(regexp_extract(line, 'CPF/CNPJ: ?([\dXx./-]+)', 1), '') IGNORE NULLS)
            OVER (PARTITION BY path ORDER BY page, place) AS cpf_cnpj_mascarado,
        string_split(regexp_extract(line, '\d{4}\.\d{6}-\d( [\d.,]+){3}'), ' ') AS words
    FROM lines
)
SELECT path, page, place, cpf_cnpj_mascarado, words[1] AS lote,
    [try_cast(replace(replace(word, '.', ''), ',', '.') AS DOUBLE) FOR word IN words[2:]] AS amounts,
    list_bool_or([regexp_matches(word, '^\D+$|,.*,') FOR word IN words[2:]]) AS unreadable
FROM named
WHERE cpf_cnpj_mascarado IS NOT NULL AND len(words) = 4
