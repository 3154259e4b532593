SELECT dimension, bucket, count(*) AS people,
    count(*) / (SELECT count(*) FROM demographics) AS share
FROM demographics UNPIVOT (bucket FOR dimension IN (genero, edad, hogar, situacion_habitacional))
GROUP BY dimension, bucket
