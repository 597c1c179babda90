WITH lots AS (
    SELECT 'past' AS origin, row_no, descricao, valor_minimo, peso_g FROM catalog_lots
    UNION ALL SELECT 'current', row_no, descricao, valor_minimo, peso_g FROM current_catalog
    UNION ALL SELECT 'bid', row_no, descricao, valor_minimo, peso_g FROM winning_bids
    UNION ALL SELECT 'listing', row_no, de_contrato, NULL, NULL FROM listings
), folded AS (
    -- DuckDB has no NFKD, so the compatibility characters of Portuguese print are spelled out.
    SELECT *, upper(strip_accents(translate(replace(coalesce(descricao, ''), 'ﬁ', 'fi'), 'ªº' || chr(160), 'ao ')))
        AS t,
        regexp_extract_all(t, '[\pL\pN_]+') AS words
    FROM lots
)
SELECT origin, row_no,
    coalesce([m FOR m IN ['metal nao nobre', 'ouro branco', 'ouro rodinado', 'ouro baixo', 'ouro amarelo', 'ouro',
                          'prata', 'platina', 'paladio', 'aco', 'cobre', 'folheado']
              IF contains(t, replace(upper(m), 'OURO RODINADO', 'RODINADO'))][1], 'outro') AS material,
    CASE WHEN NOT contains(t, 'OURO')
        AND NOT list_has_any(words, ['24K', '22K', '21K', '18K', '14K', '10K']) THEN 'sem ouro'
         WHEN regexp_matches(t, '\b999[,.]?\d*/1000\b') THEN '999 / 24k'
         ELSE coalesce([p FOR p IN ['999 / 24k', '995', '990', '986', '916 / 22k', '900', '875 / 21k', '850', '800',
                                    '750 / 18k', '585 / 14k', '416 / 10k']
                        IF list_has_any(words, string_split(upper(p), ' / '))][1],
                       if('OURO BAIXO' IN t, 'ouro baixo sem teor', 'ouro sem teor')) END AS gold_purity,
    coalesce(nullif(array_to_string(
        [trim(i) FOR i IN ['moeda', 'lingote', 'anel', 'brinco', 'colar', 'corrente', 'pulseira', 'pendente', 'alianca',
                           'relogio', 'tornozeleira', 'argola', 'broche', 'medalha', 'par ']
         IF contains(t, upper(i)) OR (i = 'pendente' AND contains(t, 'PINGENTE'))][:3], ', '), ''), 'outro')
             AS item_type,
    coalesce(nullif(array_to_string(
        [g FOR g IN ['diamante', 'perola', 'esmeralda', 'coral', 'hematita', 'pedra']
         IF contains(t, upper(g)) OR (g = 'diamante' AND contains(t, 'BRILHANTE'))], ', '), ''), 'sem gemas')
             AS gem_group,
    if(regexp_matches(t, 'DEFEITO|AMASSAD|AVARI'), 'com defeito', 'sem defeito') AS defect_status,
    ['R$0-500', 'R$500-1k', 'R$1k-2k', 'R$2k-5k', 'R$5k-10k', 'R$10k-20k', 'R$20k+']
        [7 - len([e FOR e IN [500, 1000, 2000, 5000, 10000, 20000] IF valor_minimo < e])] AS price_band,
    ['0-3g', '3-5g', '5-10g', '10-20g', '20-50g', '50-100g', '100g+']
        [7 - len([e FOR e IN [3, 5, 10, 20, 50, 100] IF peso_g < e])] AS weight_band
FROM folded
