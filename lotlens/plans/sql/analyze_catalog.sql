-- uses: appraised_lots
SELECT path, row_no::INT AS seq, lote, valor_minimo, peso_g, tipo_lote, teor_detectado, total_objetivo_com_tarifa,
    custo_objetivo_por_g_fino, spread_objetivo_vs_spot, score_basico,
    (row_number() OVER (PARTITION BY path ORDER BY score_basico DESC, spread_objetivo_vs_spot DESC, row_no))::INT
        AS lot_rank
FROM appraised_lots
WHERE origin = 'parsed'
