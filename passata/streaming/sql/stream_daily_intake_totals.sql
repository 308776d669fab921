SELECT
    intake_date AS report_date,
    count(*) AS total_loads_received,
    coalesce(sum(weighbridge_net_weight_kg), 0) AS total_net_weight_kg,
    coalesce(sum(rotten_damaged_weight_kg), 0) AS rotten_damaged_weight_kg,
    coalesce(sum(usd_total_value), 0) AS total_value_usd,
    avg(good_quality_brix) AS avg_brix,
    count(*) FILTER (
        rotten_damaged_pct >= 10 OR good_quality_brix < 12
        OR weighbridge_net_weight_kg IS NULL OR usd_total_value IS NULL
    ) AS exception_loads
FROM intake_facts
WHERE intake_date IS NOT NULL
GROUP BY 1
