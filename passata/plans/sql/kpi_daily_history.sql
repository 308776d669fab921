WITH facts AS (
    SELECT intake_date AS day, 1 AS loads, weighbridge_net_weight_kg AS net, usd_total_value AS paid,
        rotten_damaged_weight_kg AS rotten, good_quality_brix AS brix
    FROM intake_facts
    UNION ALL BY NAME
    SELECT start_date AS day, 1 AS drums, content_weight AS paste FROM staged_drums
), periods AS (
    SELECT
        day AS report_date,
        unnest(['Day', 'WTD', 'MTD', 'YTD']) AS period_name,
        unnest([day, date_trunc('week', day), date_trunc('month', day), date_trunc('year', day)])::DATE AS period_start
    FROM (SELECT DISTINCT day FROM facts WHERE day IS NOT NULL)
)
SELECT
    report_date, period_name, period_start,
    count(loads) AS loads_received,
    coalesce(sum(net), 0) AS net_weight,
    coalesce(sum(paid), 0) AS total_value,
    avg(brix) AS average_brix,
    if(net_weight > 0, 100 - 100 * coalesce(sum(rotten), 0) / net_weight, NULL) AS pct_good,
    count(drums) AS drums_filled,
    coalesce(sum(paste), 0) AS paste_produced,
    if(net_weight > 0, paste_produced / net_weight, NULL) AS conversion_ratio,
    coalesce(sum(rotten), 0) AS total_losses
FROM periods
JOIN facts ON day BETWEEN period_start AND report_date
GROUP BY 1, 2, 3
