-- Acceleration without its trip mean, along directions found from gravity and from changes of speed.
WITH q AS (
  SELECT *, coalesce(isfinite(acceleration_x) AND isfinite(acceleration_y) AND isfinite(acceleration_z), false) AS known FROM ({repaired}) q
), speeds AS (
  SELECT bookingID, second, avg(Speed) AS v FROM q WHERE isfinite(second) AND isfinite(Speed) GROUP BY ALL
), rates AS (
  SELECT bookingID, second, (v - lag(v) OVER w) / (second - lag(second) OVER w) AS rate FROM speeds WINDOW w AS (PARTITION BY bookingID ORDER BY second)
), means AS (
  SELECT bookingID, avg(acceleration_x) AS ux, avg(acceleration_y) AS uy, avg(acceleration_z) AS uz FROM q WHERE known GROUP BY bookingID
), motions AS (
  SELECT q.bookingID, q.second, ux, uy, uz, coalesce(rate, 0) AS rate, CASE WHEN known THEN acceleration_x - ux END AS mx,
         CASE WHEN known THEN acceleration_y - uy END AS my, CASE WHEN known THEN acceleration_z - uz END AS mz
  FROM q LEFT JOIN means USING (bookingID) LEFT JOIN rates ON rates.bookingID = q.bookingID AND rates.second = q.second
), pushes AS (
  SELECT bookingID, any_value(ux) AS ux, any_value(uy) AS uy, any_value(uz) AS uz, sum(rate * mx) AS px, sum(rate * my) AS py, sum(rate * mz) AS pz
  FROM motions GROUP BY bookingID
), lengths AS (
  SELECT *, CASE WHEN sqrt(ux * ux + uy * uy + uz * uz) >= 1e-6 THEN sqrt(ux * ux + uy * uy + uz * uz) END AS nu FROM pushes
), fronts AS (
  SELECT bookingID, ux, uy, uz, nu, px - k * ux AS fx, py - k * uy AS fy, pz - k * uz AS fz
  FROM (SELECT *, (px * ux + py * uy + pz * uz) / (nu * nu) AS k FROM lengths) l
), sides AS (
  SELECT *, sqrt(fx * fx + fy * fy + fz * fz) AS nf, uy * fz - uz * fy AS lx, uz * fx - ux * fz AS ly, ux * fy - uy * fx AS lz FROM fronts
), trips AS (
  SELECT bookingID, nu, fx, fy, fz, lx, ly, lz, CASE WHEN nf >= 1e-6 THEN nf END AS nf,
         CASE WHEN sqrt(lx * lx + ly * ly + lz * lz) >= 1e-6 THEN sqrt(lx * lx + ly * ly + lz * lz) END AS nl FROM sides
)
SELECT m.bookingID, m.second, round((mx * fx + my * fy + mz * fz) / nf, 9) AS forward_acceleration,
       round((mx * lx + my * ly + mz * lz) / nl, 9) AS left_acceleration, round((mx * ux + my * uy + mz * uz) / nu, 9) AS up_acceleration
FROM motions m LEFT JOIN trips USING (bookingID)
