SELECT DISTINCT individual_id, population FROM population_panel WHERE population IN ('KAV', 'LUM', 'TOR')
