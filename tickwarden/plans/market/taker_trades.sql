-- The taker's row of each valid trade, once.
SELECT DISTINCT * FROM $valid_fills WHERE taker
