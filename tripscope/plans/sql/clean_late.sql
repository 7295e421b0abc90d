-- Late readings with NaN turned into NULL and Accuracy absent (NULL).
SELECT bookingID,
       CAST(NULL AS DOUBLE) AS Accuracy,
       CASE WHEN lower(CAST(Bearing AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Bearing END AS Bearing,
       CASE WHEN lower(CAST(acceleration_x AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE acceleration_x END AS acceleration_x,
       CASE WHEN lower(CAST(acceleration_y AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE acceleration_y END AS acceleration_y,
       CASE WHEN lower(CAST(acceleration_z AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE acceleration_z END AS acceleration_z,
       CASE WHEN lower(CAST(gyro_x AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gyro_x END AS gyro_x,
       CASE WHEN lower(CAST(gyro_y AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gyro_y END AS gyro_y,
       CASE WHEN lower(CAST(gyro_z AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE gyro_z END AS gyro_z,
       CASE WHEN lower(CAST(second AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE second END AS second,
       CASE WHEN lower(CAST(Speed AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Speed END AS Speed
FROM late_readings
