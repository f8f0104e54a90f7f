SELECT
    report_date, deal_surrogate_key, deal_id, deal_owner, deal_name, deal_value, deal_stage,
    deal_vertical, valid_from
FROM (SELECT DISTINCT report_date FROM report_dates)
JOIN (${dated_versions}) ON start_date <= report_date
    AND (end_date IS NULL OR end_date > report_date)
