-- Runs of harsh steps between a trip's GPS fixes, one row per run.
WITH fixes AS (
  SELECT bookingID, second, Speed, Bearing FROM ({repaired}) q
  WHERE isfinite(second) AND isfinite(Speed) AND isfinite(Bearing)
  QUALIFY row_number() OVER (PARTITION BY bookingID, second ORDER BY {tiebreak}) = 1
), pairs AS (
  SELECT *, row_number() OVER w AS n, lag(second) OVER w AS s0, lag(Speed) OVER w AS v0, abs(Bearing - lag(Bearing) OVER w) % 360 AS d
  FROM fixes WINDOW w AS (PARTITION BY bookingID ORDER BY second)
), steps AS (
  SELECT *, round((Speed - v0) / (second - s0), 6) AS speed_rate, round((Speed + v0) / 2 * radians(least(d, 360 - d)) / (second - s0), 6) AS side_rate
  FROM pairs WHERE second - s0 <= 5
), harsh AS (
  SELECT bookingID, 'acceleration' AS kind, n, s0, second, speed_rate AS rate FROM steps WHERE speed_rate >= 2
  UNION ALL SELECT bookingID, 'braking', n, s0, second, -speed_rate FROM steps WHERE speed_rate <= -2
  UNION ALL SELECT bookingID, 'turn', n, s0, second, side_rate FROM steps WHERE side_rate >= 2
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY bookingID, kind ORDER BY n) AS run FROM harsh
)
SELECT bookingID, kind, min(s0) AS start_second, max(second) AS end_second, max(rate) AS peak FROM runs GROUP BY bookingID, kind, run
