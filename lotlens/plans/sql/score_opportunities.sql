-- uses: labelled_catalog
SELECT row_no, minimo_por_g AS current_min_per_g,
    CASE WHEN minimo_por_g IS NULL THEN 0 WHEN minimo_por_g <= 350 THEN 100 WHEN minimo_por_g <= 450 THEN 80
         WHEN minimo_por_g <= 550 THEN 60 WHEN minimo_por_g <= 650 THEN 40 ELSE 20 END
        + if(gold_purity LIKE '9%', 25, 0) + if(gem_group = 'sem gemas', 0, 10)
        - if(defect_status = 'com defeito', 10, 0) AS opportunity_score,
    if('OURO' IN upper(descricao) AND NOT regexp_matches(upper(descricao), 'REL[ÓO]GIO|METAL N[ÃA]O NOBRE'), 1, 0)
        AS clean_gold_flag
FROM labelled_catalog
