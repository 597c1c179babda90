-- uses: build_lances
WITH bids AS (
    SELECT row_no, ratio, dimension, segment, strftime(auction_date, '%Y-%m') AS auction_month
    FROM build_lances UNPIVOT (segment FOR dimension IN (material, item_type, gold_purity))
    WHERE auction_date IS NOT NULL AND ratio IS NOT NULL
), forecasts AS (
    SELECT row_no, auction_month, ratio,
        avg(coalesce((SELECT median(e.ratio) FROM bids e
                      WHERE e.dimension = b.dimension AND e.segment = b.segment AND e.auction_month < b.auction_month),
                          1.5))
            AS expected
    FROM bids b
    GROUP BY row_no, auction_month, ratio
)
SELECT auction_month, count(*) AS lots, avg(expected) AS avg_expected_ratio, avg(ratio) AS avg_ratio,
    avg(abs(expected - ratio)) AS mean_abs_error, avg((ratio <= expected + 1e-9)::INT) AS win_rate
FROM forecasts
GROUP BY auction_month
