-- uses: current_opportunities, build_historical_lots
WITH lots AS (
    SELECT 'current' AS source, uf, cidade, item_type, material, gold_purity, gem_group,
        (min(data_inicio_norm) OVER ())::TEXT AS min_date, (max(data_fim_norm) OVER ())::TEXT AS max_date
    FROM current_opportunities
    UNION ALL
    SELECT 'history', uf, cidade, item_type, material, gold_purity, gem_group,
        (min(coalesce(auction_date, catalog_date)) OVER ())::TEXT,
            (max(coalesce(auction_date, catalog_date)) OVER ())::TEXT
    FROM build_historical_lots
)
SELECT DISTINCT source, facet, facet_value
FROM lots UNPIVOT (facet_value
    FOR facet IN (uf, cidade, item_type, material, gold_purity, gem_group, min_date, max_date))
WHERE facet_value <> ''
