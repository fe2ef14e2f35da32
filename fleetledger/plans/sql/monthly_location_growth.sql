WITH months AS (
    SELECT pickup_location AS site, month_start, count(*) AS n, coalesce(sum(amount), 0) AS total
    FROM rentals WHERE pickup_location IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT m.site AS pickup_location, m.month_start, m.n AS rentals, m.total::DOUBLE AS revenue,
       (m.total - p.total)::DOUBLE / p.total::DOUBLE AS month_growth,
       (m.total - y.total)::DOUBLE / y.total::DOUBLE AS year_growth,
       rank() OVER (PARTITION BY m.month_start ORDER BY m.total DESC) AS revenue_rank
FROM months m
LEFT JOIN months p
  ON p.site = m.site AND p.month_start = m.month_start - INTERVAL 1 MONTH AND p.total > 0
LEFT JOIN months y
  ON y.site = m.site AND y.month_start = m.month_start - INTERVAL 1 YEAR AND y.total > 0
