SELECT
    intake_date AS report_date,
    count(*) AS total_loads_received,
    coalesce(sum(weighbridge_net_weight_kg), 0) AS total_net_weight_kg,
    coalesce(sum(usd_total_value), 0) AS total_value_usd,
    avg(price_per_kg) AS avg_price_per_kg,
    avg(good_quality_brix) AS avg_brix,
    avg(good_quality_ph) AS avg_ph
FROM intake_facts
WHERE intake_date IS NOT NULL
GROUP BY 1
