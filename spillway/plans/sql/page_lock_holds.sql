WITH e AS (
  SELECT DISTINCT event_seq, event_time, event_name = 'lock_acquired' AS taken, session_id, page_id FROM trace_events
  WHERE event_name IN ('lock_acquired', 'lock_released') AND resource_type = 'PAGE' AND page_id IS NOT NULL
    AND lower(database_name) = 'erplab'),
-- Acquisitions after the same number of releases belong to one hold.
numbered AS (
  SELECT *, count(*) FILTER (NOT taken) OVER (PARTITION BY session_id, page_id ORDER BY event_time, event_seq) AS releases FROM e),
releases AS (SELECT session_id, page_id, releases - 1 AS releases, event_time FROM numbered WHERE NOT taken),
holds AS (
  SELECT arg_min(event_seq, (n.event_time, event_seq)) AS acquired_seq, session_id, page_id, min(n.event_time) AS acquired_at,
         any_value(r.event_time) AS released_at
  FROM (SELECT event_seq, event_time, session_id, page_id, releases FROM numbered WHERE taken) n
  LEFT JOIN (SELECT session_id, page_id, releases, event_time FROM releases) r USING (session_id, page_id, releases)
  GROUP BY session_id, page_id, releases)
SELECT h.acquired_seq, h.session_id, h.page_id, h.acquired_at, h.released_at,
       date_diff('microsecond', h.acquired_at, h.released_at) AS held_us,
       CASE WHEN h.released_at IS NOT NULL THEN count(o.acquired_seq) END AS overlaps
FROM holds h LEFT JOIN holds o ON o.page_id = h.page_id AND o.session_id <> h.session_id
  AND o.acquired_at < h.released_at AND o.released_at > h.acquired_at
GROUP BY h.acquired_seq, h.session_id, h.page_id, h.acquired_at, h.released_at
