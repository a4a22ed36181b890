"""Order books, candles and trade statistics."""
