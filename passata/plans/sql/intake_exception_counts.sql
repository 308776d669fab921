SELECT
    intake_date AS report_date,
    count(*) FILTER (rotten_damaged_pct >= 10) AS high_rotten_loads,
    count(*) FILTER (good_quality_brix < 12) AS low_brix_loads,
    count(*) - count(weighbridge_net_weight_kg) AS missing_net_weight,
    count(*) - count(usd_total_value) AS missing_total_value
FROM intake_facts
WHERE intake_date IS NOT NULL
GROUP BY 1
