WITH RECURSIVE shares AS (
    SELECT DISTINCT deal_owner, deal_id FROM staged_deal_events WHERE deal_owner IS NOT NULL
),
links AS (
    SELECT DISTINCT one.deal_owner AS colleague, other.deal_owner AS partner
    FROM shares AS one JOIN shares AS other USING (deal_id)
),
reach(deal_owner, colleague) AS (
    SELECT deal_owner, deal_owner FROM shares
    UNION
    SELECT deal_owner, partner FROM reach JOIN links USING (colleague)
),
members AS (
    SELECT deal_owner, min(colleague) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
)
SELECT members.*, group_deals
FROM members
JOIN (
    SELECT group_id, count(DISTINCT deal_id) AS group_deals
    FROM members JOIN shares USING (deal_owner) GROUP BY ALL
) USING (group_id)
