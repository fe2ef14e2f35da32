SELECT vehicle_type, count(*) AS rental_count
FROM city_mart
GROUP BY ALL
ORDER BY rental_count DESC, vehicle_type
LIMIT 1
