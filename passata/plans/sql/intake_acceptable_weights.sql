SELECT
    submission_id, intake_date, weighbridge_net_weight_kg, rotten_damaged_weight_kg,
    coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0) AS acceptable_weight_kg,
    if(weighbridge_net_weight_kg > 0, 100 * acceptable_weight_kg / weighbridge_net_weight_kg, NULL) AS acceptable_pct
FROM intake_facts
