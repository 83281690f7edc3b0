-- Road addresses rebuilt from their parts and checked against the stored one.
SELECT id, concat_ws(' ', si_do, road_gu, road, number) AS composed,
       concat_ws(' ', si_do, road_gu, road, number) = road_address AS matches
FROM gazetteer WHERE si_do IS NOT NULL
