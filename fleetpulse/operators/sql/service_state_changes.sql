-- SQL services whose greatest state differs between consecutive capture days of their machine.
WITH t AS (
  SELECT *, upper(trim(machine_name)) AS machine, date_trunc('day', captured_at) AS capture FROM service_states
), caps AS (
  SELECT machine, capture, lead(capture) OVER (PARTITION BY machine ORDER BY capture) AS next_capture
  FROM (SELECT DISTINCT machine, capture FROM t)
), s AS (
  SELECT machine, upper(trim(service_name)) AS service, capture, max(state) AS state
  FROM t WHERE lower(display_name) LIKE '%sql%' GROUP BY ALL
)
SELECT a.machine AS machine_name, a.service AS service_name, c.capture AS from_capture, c.next_capture AS to_capture,
       a.state AS from_state, b.state AS to_state
FROM caps c
JOIN s a ON a.machine = c.machine AND a.capture = c.capture
JOIN s b ON b.machine = c.machine AND b.service = a.service AND b.capture = c.next_capture
WHERE a.state IS DISTINCT FROM b.state
