-- uses: build_historical_lots
WITH offered AS (
    SELECT dimension, band, count(*) AS offers
    FROM build_historical_lots UNPIVOT (band FOR dimension IN (price_band, weight_band))
    GROUP BY ALL
)
SELECT dimension, band,
    coalesce(list_position(['R$0-500', 'R$500-1k', 'R$1k-2k', 'R$2k-5k', 'R$5k-10k', 'R$10k-20k', 'R$20k+'], band),
             list_position(['0-3g', '3-5g', '5-10g', '10-20g', '20-50g', '50-100g', '100g+'], band)) AS band_order,
    offers AS catalog_lots, count(row_no) AS sold_lots, sold_lots / offers AS sale_rate, avg(ratio) AS avg_ratio,
    median(total_por_g) AS median_total_per_g
FROM offered LEFT JOIN (FROM build_lances UNPIVOT (band FOR dimension IN (price_band, weight_band)))
    USING (dimension, band)
GROUP BY dimension, band, offers
