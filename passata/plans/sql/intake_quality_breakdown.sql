WITH days AS (
    SELECT
        intake_date,
        coalesce(sum(weighbridge_net_weight_kg), 0) AS net,
        coalesce(sum(rotten_damaged_weight_kg), 0) AS rotten,
        coalesce(sum(usd_total_value), 0) AS paid
    FROM intake_facts
    WHERE intake_date IS NOT NULL
    GROUP BY 1
)
SELECT
    intake_date AS report_date,
    net - rotten AS acceptable_weight_kg,
    rotten AS rotten_damaged_weight_kg,
    net AS total_weight_kg,
    if(net > 0, 100 * (net - rotten) / net, NULL) AS acceptable_pct,
    if(net > 0, 100 * rotten / net, NULL) AS rotten_damaged_pct,
    paid AS total_value_usd
FROM days
