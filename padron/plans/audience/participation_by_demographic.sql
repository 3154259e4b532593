SELECT dimension, bucket, count(*) AS people,
    count(*) FILTER (enrolled) AS enrolled,
    count(*) FILTER (chatted) AS chatted,
    count(*) FILTER (attended) AS attended,
    avg(attended::INTEGER) AS attendance_rate
FROM demographics UNPIVOT (bucket FOR dimension IN (genero, edad, hogar, situacion_habitacional))
GROUP BY dimension, bucket
