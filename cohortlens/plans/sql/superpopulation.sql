WITH p AS (SELECT DISTINCT individual_id, population FROM population_panel)
SELECT p.individual_id, p.population, coalesce(g.super_population, p.population) AS super_population, CAST(CASE WHEN g.super_population IS NULL THEN -1 ELSE g.super_order END AS INTEGER) AS code FROM p LEFT JOIN population_groups g ON g.population = p.population
