-- Snapshots and deltas, numbered per symbol, with the number of snapshots so far.
SELECT *,
       row_number() OVER by_time AS step,
       count(*) FILTER (update_type = 'snapshot') OVER by_time AS era
FROM (SELECT DISTINCT ON (update_id) * FROM book_updates WHERE update_type IN ('snapshot', 'delta'))
WINDOW by_time AS (PARTITION BY symbol ORDER BY event_time, update_id)
