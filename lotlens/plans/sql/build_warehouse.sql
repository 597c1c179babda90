-- uses: build_buyers, load_periods, universe, buyer_concentration, premium_bands, strategy_backtest
-- uses: gem_value, geography, current_opportunities, premium_by_segment, current_value_by_segment
-- uses: sweet_spots
SELECT name, if(starts_with(name, 'v_'), 'view', 'table') AS kind, row_count
FROM (
    SELECT 'lances' AS name, count(*) AS row_count FROM build_lances
    UNION ALL SELECT 'historical_lots', count(*) FROM build_historical_lots
    UNION ALL SELECT 'current_lots', count(*) FROM build_current_lots
    UNION ALL SELECT 'buyers', count(*) FROM build_buyers
    UNION ALL SELECT 'history_periods', count(*) FROM load_periods
    UNION ALL SELECT 'history_files', count(*) FROM file_manifest
    UNION ALL SELECT 'result_files', count(*) FROM merge_file_indexes
    UNION ALL SELECT 'v_market_summary', count(*) FROM market_summary
    UNION ALL SELECT 'v_universe', count(*) FROM universe
    UNION ALL SELECT 'v_buyer_concentration', count(*) FROM buyer_concentration
    UNION ALL SELECT 'v_premium_bands', count(*) FROM premium_bands
    UNION ALL SELECT 'v_strategy_backtest', count(*) FROM strategy_backtest
    UNION ALL SELECT 'v_gem_value', count(*) FROM gem_value
    UNION ALL SELECT 'v_geography', count(*) FROM geography
    UNION ALL SELECT 'v_current_opportunities', count(*) FROM current_opportunities
    UNION ALL SELECT 'v_premium_by_material', count(*) FROM premium_by_segment WHERE dimension = 'material'
    UNION ALL SELECT 'v_premium_by_type', count(*) FROM premium_by_segment WHERE dimension = 'item_type'
    UNION ALL SELECT 'v_premium_by_purity', count(*) FROM premium_by_segment WHERE dimension = 'gold_purity'
    UNION ALL SELECT 'v_current_value_by_material', count(*) FROM current_value_by_segment WHERE dimension = 'material'
    UNION ALL SELECT 'v_current_value_by_type', count(*) FROM current_value_by_segment WHERE dimension = 'item_type'
    UNION ALL SELECT 'v_current_value_by_purity', count(*) FROM current_value_by_segment WHERE dimension = 'gold_purity'
    UNION ALL SELECT 'v_price_sweet_spot', count(*) FROM sweet_spots WHERE dimension = 'price_band'
    UNION ALL SELECT 'v_weight_sweet_spot', count(*) FROM sweet_spots WHERE dimension = 'weight_band'
)
