WITH sided AS (
    SELECT ticker_full, dt, px_252_dma, if(px_252_dma > 0, 'above', 'below') AS side,
           row_number() OVER (PARTITION BY ticker_full ORDER BY dt DESC) AS from_end,
           row_number() OVER (PARTITION BY ticker_full, px_252_dma > 0 ORDER BY dt DESC) AS from_end_of_side
    FROM $performance_history
    WHERE px_252_dma <> 0
)
SELECT ticker_full, min(dt) AS start_dt, max(dt) AS end_dt, side, count(*) AS bars,
       if(side = 'above', max(px_252_dma), min(px_252_dma)) AS extreme, min(from_end) = 1 AS is_open
FROM sided
GROUP BY ticker_full, side, from_end - from_end_of_side
