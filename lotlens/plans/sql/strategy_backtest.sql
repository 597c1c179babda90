SELECT bid_markup, count(*) FILTER (lance / nullif(valor_minimo, 0) - 1 <= bid_markup) AS lots_that_would_win,
    count(*) AS total_result_lots, lots_that_would_win / total_result_lots AS win_rate
FROM (SELECT *, unnest([0.05e0, 0.1e0, 0.2e0, 0.5e0, 1e0]) AS bid_markup FROM winning_bids)
GROUP BY bid_markup
