-- Five validity flags, the daily return and the exact large-move flag per core bar.
SELECT symbol, trade_date,
       CASE WHEN open > 0 AND high > 0 AND low > 0 AND close > 0 THEN 1 ELSE 0 END AS valid_price_values,
       CASE WHEN volume >= 0 THEN 1 ELSE 0 END AS valid_volume,
       CASE WHEN low <= high THEN 1 ELSE 0 END AS valid_high_low,
       CASE WHEN open BETWEEN low AND high THEN 1 ELSE 0 END AS valid_open_range,
       CASE WHEN close BETWEEN low AND high THEN 1 ELSE 0 END AS valid_close_range,
       CASE WHEN prev > 0 AND adj_close IS NOT NULL
            THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return,
       CASE WHEN prev > 0 AND adj_close IS NOT NULL AND abs(adj_close - prev) > prev * 0.3 THEN 1 ELSE 0 END AS large_daily_move_flag
FROM (SELECT *, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
