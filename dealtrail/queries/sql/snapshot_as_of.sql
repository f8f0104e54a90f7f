-- The daily snapshot up to the day in the table `as_of`.
SELECT
    start_date + unnest(range(least(end_date, last_day + 1) - start_date))::INT AS snapshot_date,
    deal_id, deal_owner, deal_name, deal_value, deal_stage, deal_vertical
FROM (${dated_versions}), as_of
