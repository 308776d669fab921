SELECT
    date_trunc('month', intake_date)::DATE AS intake_month,
    lower(regexp_replace(coalesce(grower_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS grower,
    count(*) AS load_count,
    coalesce(sum(weighbridge_net_weight_kg), 0) AS net_weight_kg,
    coalesce(sum(usd_total_value), 0) AS total_value_usd,
    if(net_weight_kg > 0, 100 - 100 * coalesce(sum(rotten_damaged_weight_kg), 0) / net_weight_kg, NULL)
        AS acceptable_pct,
    avg(good_quality_brix) AS avg_brix,
    count(*) FILTER (
        rotten_damaged_pct >= 10 OR good_quality_brix < 12
        OR weighbridge_net_weight_kg IS NULL OR usd_total_value IS NULL
    ) AS exception_loads,
    (rank() OVER (PARTITION BY intake_month ORDER BY exception_loads DESC))::INT AS exception_rank
FROM intake_facts
WHERE intake_date IS NOT NULL
GROUP BY 1, 2
