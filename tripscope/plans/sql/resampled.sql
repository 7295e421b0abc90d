-- Each signal of a trip at every whole second, on a line between measured values at most 30 seconds apart.
WITH long AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bookingID, second ORDER BY {tiebreak}) AS place FROM ({repaired}) q WHERE isfinite(second)) r
  UNPIVOT (v FOR signal IN (Accuracy, Bearing, acceleration_x, acceleration_y, acceleration_z, gyro_x, gyro_y, gyro_z, Speed))
), one AS (
  SELECT bookingID, signal, second AS s, v FROM long WHERE isfinite(v) QUALIFY row_number() OVER (PARTITION BY bookingID, signal, second ORDER BY place) = 1
), pairs AS (
  SELECT *, lead(s) OVER w AS s1, lead(v) OVER w AS v1 FROM one WINDOW w AS (PARTITION BY bookingID, signal ORDER BY s)
), grid AS (
  SELECT *, unnest(range(ceil(s)::BIGINT, CASE WHEN s1 - s <= 30 THEN ceil(s1)::BIGINT ELSE floor(s)::BIGINT + 1 END))::DOUBLE AS t,
         (v1 - v + 720) % 360 AS d FROM pairs
), found AS (
  SELECT bookingID, t, signal, CASE WHEN t = s THEN v WHEN signal <> 'Bearing' THEN v + (v1 - v) * (t - s) / (s1 - s)
         WHEN round(d, 6) <= 180 THEN v + d * (t - s) / (s1 - s) ELSE v - (360 - d) * (t - s) / (s1 - s) END AS x FROM grid
)
SELECT bookingID, t AS second, round(max(x) FILTER (signal = 'Accuracy'), 9) AS Accuracy,
       round((max(x) FILTER (signal = 'Bearing') + 360) % 360, 9) % 360 AS Bearing,
       round(max(x) FILTER (signal = 'acceleration_x'), 9) AS acceleration_x, round(max(x) FILTER (signal = 'acceleration_y'), 9) AS acceleration_y,
       round(max(x) FILTER (signal = 'acceleration_z'), 9) AS acceleration_z, round(max(x) FILTER (signal = 'gyro_x'), 9) AS gyro_x,
       round(max(x) FILTER (signal = 'gyro_y'), 9) AS gyro_y, round(max(x) FILTER (signal = 'gyro_z'), 9) AS gyro_z, round(max(x) FILTER (signal = 'Speed'), 9) AS Speed
FROM found GROUP BY bookingID, t
