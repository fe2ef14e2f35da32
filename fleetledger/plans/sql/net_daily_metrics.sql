SELECT rental_date,
       count(*) AS gross_rentals,
       coalesce(sum(amount), 0)::DOUBLE AS gross_revenue,
       count(*) FILTER (is_latest) AS net_rentals,
       coalesce(sum(amount) FILTER (is_latest), 0)::DOUBLE AS net_revenue
FROM rental_versions
GROUP BY rental_date
