-- The 39 enrichment columns with plain per-trip windows over {source}; {back}/{ahead} set the
-- gravity window and {wrap} the heading fold.
WITH r AS ({source}),
o AS (
  SELECT r.*,
         row_number() OVER w AS pos,
         avg(gyro_x) OVER t AS gyro_x_stable,
         avg(gyro_y) OVER t AS gyro_y_stable,
         avg(gyro_z) OVER t AS gyro_z_stable,
         avg(acceleration_x) OVER (w ROWS BETWEEN {back} PRECEDING AND {ahead} FOLLOWING) AS acceleration_x_gravity,
         avg(acceleration_y) OVER (w ROWS BETWEEN {back} PRECEDING AND {ahead} FOLLOWING) AS acceleration_y_gravity,
         avg(acceleration_z) OVER (w ROWS BETWEEN {back} PRECEDING AND {ahead} FOLLOWING) AS acceleration_z_gravity,
         second - lag(second) OVER w AS sd,
         Bearing - lag(Bearing) OVER w AS bd0,
         Speed - lag(Speed) OVER w AS vd,
         sum(Accuracy) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS Accuracy_sum
  FROM r
  WINDOW t AS (PARTITION BY bookingID),
         w AS (PARTITION BY bookingID ORDER BY second NULLS LAST, Accuracy NULLS LAST, Bearing NULLS LAST,
               acceleration_x NULLS LAST, acceleration_y NULLS LAST, acceleration_z NULLS LAST,
               gyro_x NULLS LAST, gyro_y NULLS LAST, gyro_z NULLS LAST, Speed NULLS LAST)
),
d AS (
  SELECT o.*,
         gyro_x - gyro_x_stable AS gyro_x_filtered,
         gyro_y - gyro_y_stable AS gyro_y_filtered,
         gyro_z - gyro_z_stable AS gyro_z_filtered,
         sqrt(acceleration_x * acceleration_x + acceleration_y * acceleration_y + acceleration_z * acceleration_z) AS acceleration_magnitude,
         acceleration_x - acceleration_x_gravity AS acceleration_x_gravity_diff,
         acceleration_y - acceleration_y_gravity AS acceleration_y_gravity_diff,
         acceleration_z - acceleration_z_gravity AS acceleration_z_gravity_diff,
         {wrap} AS bd
  FROM o
),
m AS (
  SELECT d.*,
         sqrt(gyro_x_filtered * gyro_x_filtered + gyro_y_filtered * gyro_y_filtered + gyro_z_filtered * gyro_z_filtered) AS gyro_filtered_magnitude,
         sqrt(acceleration_x_gravity_diff * acceleration_x_gravity_diff + acceleration_y_gravity_diff * acceleration_y_gravity_diff
              + acceleration_z_gravity_diff * acceleration_z_gravity_diff) AS acceleration_gravity_diff_magnitude
  FROM d
),
a AS (
  SELECT m.*,
         sqrt(acceleration_y_gravity * acceleration_y_gravity + acceleration_z_gravity * acceleration_z_gravity) AS th_den,
         sqrt(acceleration_x_gravity * acceleration_x_gravity + acceleration_z_gravity * acceleration_z_gravity) AS ps_den,
         sqrt(acceleration_x_gravity * acceleration_x_gravity + acceleration_y_gravity * acceleration_y_gravity) AS ph_num
  FROM m
)
SELECT bookingID, Accuracy, Bearing, acceleration_x, acceleration_y, acceleration_z, gyro_x, gyro_y, gyro_z, second, Speed,
       CASE WHEN second IS NULL THEN NULL ELSE pos END AS sequence,
       gyro_x_stable, gyro_y_stable, gyro_z_stable,
       gyro_x_filtered, gyro_y_filtered, gyro_z_filtered,
       gyro_filtered_magnitude,
       stddev_samp(gyro_filtered_magnitude) OVER (PARTITION BY bookingID) AS gyro_filtered_std,
       acceleration_x_gravity, acceleration_y_gravity, acceleration_z_gravity,
       acceleration_magnitude,
       acceleration_x_gravity_diff, acceleration_y_gravity_diff, acceleration_z_gravity_diff,
       acceleration_gravity_diff_magnitude,
       stddev_samp(acceleration_magnitude) OVER (PARTITION BY bookingID) AS acceleration_std,
       stddev_samp(acceleration_gravity_diff_magnitude) OVER (PARTITION BY bookingID) AS acceleration_gravity_diff_std,
       atan(CASE WHEN acceleration_x_gravity IS NULL OR th_den IS NULL THEN NULL WHEN th_den <> 0 THEN acceleration_x_gravity / th_den
                 WHEN acceleration_x_gravity > 0 THEN 'inf'::DOUBLE WHEN acceleration_x_gravity < 0 THEN '-inf'::DOUBLE END) * 360 / pi() AS orientation_theta,
       atan(CASE WHEN acceleration_y_gravity IS NULL OR ps_den IS NULL THEN NULL WHEN ps_den <> 0 THEN acceleration_y_gravity / ps_den
                 WHEN acceleration_y_gravity > 0 THEN 'inf'::DOUBLE WHEN acceleration_y_gravity < 0 THEN '-inf'::DOUBLE END) * 360 / pi() AS orientation_psi,
       atan(CASE WHEN ph_num IS NULL OR acceleration_z_gravity IS NULL THEN NULL WHEN acceleration_z_gravity <> 0 THEN ph_num / acceleration_z_gravity
                 WHEN ph_num > 0 THEN 'inf'::DOUBLE WHEN ph_num < 0 THEN '-inf'::DOUBLE END) * 360 / pi() AS orientation_phi,
       coalesce(sd, 0) AS second_diff,
       coalesce(bd, 0) AS Bearing_diff,
       coalesce(vd, 0) AS Speed_diff,
       coalesce(CASE WHEN bd IS NULL OR sd IS NULL THEN NULL WHEN sd <> 0 THEN bd / sd
                     WHEN bd > 0 THEN 'inf'::DOUBLE WHEN bd < 0 THEN '-inf'::DOUBLE END, 0) AS Bearing_dps,
       coalesce(CASE WHEN vd IS NULL OR sd IS NULL THEN NULL WHEN sd <> 0 THEN vd / sd
                     WHEN vd > 0 THEN 'inf'::DOUBLE WHEN vd < 0 THEN '-inf'::DOUBLE END, 0) AS Speed_dps,
       Accuracy_sum
FROM a
