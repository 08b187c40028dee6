-- Typed staging-shaped rows for every landed vendor row; NaN and infinity become NULL.
SELECT landing_id, trim(ticker, E' \t') AS symbol, bar_date AS trade_date,
       TRY_CAST(open AS DECIMAL(18,6)) AS open,
       TRY_CAST(high AS DECIMAL(18,6)) AS high,
       TRY_CAST(low AS DECIMAL(18,6)) AS low,
       TRY_CAST(close AS DECIMAL(18,6)) AS close,
       TRY_CAST(adj_close AS DECIMAL(18,6)) AS adj_close,
       volume, feed AS source
FROM vendor_bars
