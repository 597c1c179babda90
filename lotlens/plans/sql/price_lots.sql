-- uses: appraised_lots
SELECT row_no, teor_detectado, lance_objetivo, total_objetivo_com_tarifa, valor_minimo_com_tarifa,
    peso_fino_estimado_g, spot_por_g_teor, COLUMNS('^custo_'), spread_objetivo_vs_spot
FROM appraised_lots
WHERE origin = 'current'
