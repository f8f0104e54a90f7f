-- Without the time of the rebuild.
SELECT * RENAME (
    owner AS deal_owner, deal_value_rm AS deal_value, metadata_vertical AS deal_vertical
)
FROM (${silver_rebuild})
