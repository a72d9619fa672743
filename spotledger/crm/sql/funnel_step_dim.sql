-- The table of funnel steps, with their order and goals, as named in delivered deals.
SELECT id AS pipelinestep_id, nullif(title, '') AS title, sequenceorder, goaldeal, goalvalue,
       isactive, isdeleted, isplanning
FROM ${newest_in_deals: [pipelinestep]}
