-- The funnel's stages with their order and win probability.
SELECT * FROM (
    VALUES ('Enquiry', 1, 0.1), ('Quoted', 2, 0.3), ('Won', 3, 0.7), ('Invoiced', 4, 1.0)
) AS weights(stage, stage_order, weight)
