-- uses: parse_catalogs
WITH lots AS (
    SELECT 'past' AS origin, NULL AS path, row_no, lote, descricao, valor_minimo, peso_g FROM catalog_lots
    UNION ALL SELECT 'current', NULL, row_no, lote, descricao, valor_minimo, peso_g FROM current_catalog
    UNION ALL SELECT 'parsed', path, seq, lote, descricao, valor_minimo, peso_g FROM parse_catalogs
), flagged AS (
    SELECT *,
        'MOEDA' IN t AS contem_moeda, 'BARRA' IN t AS contem_barra, 'DIAMANTE' IN t AS contem_diamante,
        regexp_matches(t, 'P[ÉE]ROLA') AS contem_perola, 'MASSA' IN t AS contem_massa,
        'ENCHIMENTO' IN t AS contem_enchimento, regexp_matches(t, 'METAL N[ÃA]O NOBRE') AS contem_metal_nao_nobre,
        regexp_matches(t, 'REL[ÓO]GIO') AS contem_relogio, 'PRATA' IN t AS contem_prata,
        'PLATINA' IN t AS contem_platina, regexp_matches(t, 'OURO (BRANCO )?BAIXO') AS contem_ouro_baixo,
        CASE WHEN contem_moeda THEN 'moeda' WHEN contem_barra THEN 'barra' WHEN contem_relogio THEN 'relogio'
             ELSE 'joia' END AS tipo_lote,
        CASE WHEN regexp_matches(s, 'OURO ?999,9') THEN 0.9999e0
             WHEN regexp_matches(s, 'OURO ?999') THEN 0.999e0
             WHEN regexp_matches(s, 'OURO ?,? ?986') THEN 0.986e0
             WHEN regexp_matches(s, 'OURO ?,? ?917') THEN 0.917e0
             WHEN regexp_matches(s, 'OURO ?,? ?900') THEN 0.9e0
             WHEN regexp_matches(s, 'OURO ?,? ?800') THEN 0.8e0 END AS teor_detectado
    FROM (SELECT *, upper(coalesce(descricao, '')) AS t, regexp_replace(t, '[\s\v\x{85}\pZ]+', ' ', 'g') AS s FROM lots)
)
SELECT * EXCLUDE (t, s),
    valor_minimo * 1.05e0 AS lance_objetivo,
    lance_objetivo * 1.06e0 AS total_objetivo_com_tarifa,
    valor_minimo * 1.06e0 AS valor_minimo_com_tarifa,
    peso_g * teor_detectado AS peso_fino_estimado_g,
    729 * teor_detectado AS spot_por_g_teor,
    valor_minimo_com_tarifa / nullif(peso_g, 0) AS custo_minimo_por_g_bruto,
    total_objetivo_com_tarifa / nullif(peso_g, 0) AS custo_objetivo_por_g_bruto,
    valor_minimo_com_tarifa / nullif(peso_fino_estimado_g, 0) AS custo_minimo_por_g_fino,
    total_objetivo_com_tarifa / nullif(peso_fino_estimado_g, 0) AS custo_objetivo_por_g_fino,
    1 - total_objetivo_com_tarifa / nullif(peso_g * spot_por_g_teor, 0) AS spread_objetivo_vs_spot,
    least(10, greatest(0,
        if(spread_objetivo_vs_spot >= 0.3e0, 3, 0) + if(teor_detectado >= 0.9e0, 2, 0)
        + if(tipo_lote IN ('moeda', 'barra'), 2, 0) - contem_perola::INT
        - 2 * (contem_massa::INT + contem_enchimento::INT + contem_metal_nao_nobre::INT + contem_relogio::INT)
    ))::DOUBLE AS score_basico
FROM flagged
