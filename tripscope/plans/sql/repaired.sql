-- Each distinct reading once, GPS loss blanked, acceleration in m/s².
SELECT d.* REPLACE (acceleration_x * unit AS acceleration_x, acceleration_y * unit AS acceleration_y, acceleration_z * unit AS acceleration_z)
FROM (SELECT bookingID, max(Accuracy) AS Accuracy, Bearing, acceleration_x, acceleration_y, acceleration_z, gyro_x, gyro_y, gyro_z, second, Speed
      FROM (SELECT * REPLACE (CASE WHEN Speed = -1 THEN NULL ELSE Bearing END AS Bearing, nullif(Speed, -1) AS Speed) FROM ({source}) r) b
      GROUP BY ALL) d
JOIN (SELECT bookingID, CASE WHEN avg(sqrt(acceleration_x ** 2 + acceleration_y ** 2 + acceleration_z ** 2)) < 5 THEN 9.80665::DOUBLE ELSE 1 END AS unit
      FROM (SELECT DISTINCT * EXCLUDE (Accuracy) REPLACE (CASE WHEN Speed = -1 THEN NULL ELSE Bearing END AS Bearing, nullif(Speed, -1) AS Speed) FROM ({source}) r) b
      GROUP BY bookingID) u USING (bookingID)
