SELECT model_name, column_name, cell AS bad_value, count(*) AS row_count
FROM (${checked_values})
JOIN (
    VALUES
        ('dim_deals', 'deal_stage', ['Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost']),
        ('stage_transitions', 'from_stage', ['Enquiry', 'Quoted', 'Won']),
        ('stage_transitions', 'to_stage', ['Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost']),
        ('conversion_funnel', 'stage', ['Enquiry', 'Quoted', 'Won', 'Invoiced']),
        ('stage_velocity', 'stage', ['Enquiry', 'Quoted', 'Won', 'Invoiced'])
) AS lists(model_name, column_name, accepted) USING (model_name, column_name)
WHERE NOT list_contains(accepted, cell)
GROUP BY ALL
