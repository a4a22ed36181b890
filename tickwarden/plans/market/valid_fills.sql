-- Each row of the trade feed with a known side and sound numbers, once.
SELECT DISTINCT * FROM trades
WHERE side IN ('BUY', 'SELL') AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
