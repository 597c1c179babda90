-- uses: listed_lots
SELECT row_number() OVER (ORDER BY score_basico DESC, spread_objetivo_vs_spot DESC, custo_objetivo_por_g_fino DESC,
        row_no, listing_row_no) AS report_rank,
    row_no, listing_row_no, lote, sg_uf, listing_row_no IS NOT NULL AS visivel_na_vitrine, valor_minimo, peso_g,
    total_objetivo_com_tarifa, custo_objetivo_por_g_fino, spread_objetivo_vs_spot, score_basico
FROM listed_lots
WHERE 'OURO' IN searched AND NOT regexp_matches(searched, 'RELÓGIO|METAL NÃO NOBRE')
