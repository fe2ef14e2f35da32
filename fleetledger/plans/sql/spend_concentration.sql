WITH spenders AS (
    SELECT sum(amount) AS spend,
           ceil(100 * row_number() OVER (ORDER BY sum(amount) DESC, user_id) / count(*) OVER ())
               ::INTEGER AS spend_percentile
    FROM rentals WHERE user_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY user_id
)
SELECT spend_percentile, count(*) AS user_count, min(spend)::DOUBLE AS min_spend,
       sum(spend)::DOUBLE AS revenue,
       (sum(sum(spend)) OVER (ORDER BY spend_percentile))::DOUBLE
           / nullif(sum(sum(spend)) OVER (), 0)::DOUBLE AS cumulative_share
FROM spenders
GROUP BY 1
