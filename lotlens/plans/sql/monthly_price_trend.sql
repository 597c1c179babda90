-- uses: build_lances
WITH months AS (
    SELECT gold_purity, date_trunc('month', auction_date) AS first_day, count(*) AS lots,
        median(total_por_g) AS median_total_per_g, sum(total) / sum(peso_g) AS weighted_total_per_g
    FROM build_lances
    WHERE auction_date IS NOT NULL AND total_por_g IS NOT NULL
    GROUP BY ALL
)
SELECT m.gold_purity, strftime(m.first_day, '%Y-%m') AS auction_month, m.lots, m.median_total_per_g,
    m.weighted_total_per_g,
    m.median_total_per_g / nullif(p.median_total_per_g, 0) AS month_on_month
FROM months m LEFT JOIN months p ON p.gold_purity = m.gold_purity AND p.first_day + INTERVAL 1 MONTH = m.first_day
