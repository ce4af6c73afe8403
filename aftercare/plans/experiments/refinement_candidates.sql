-- uses: search_results_merge
WITH grids (setting, grid) AS (
    VALUES
        ('hp_peso_positivo', ['1', '3', '5', '8', '12']),
        ('hp_n_estimators', ['100', '200', '400', '600', '800']),
        ('hp_max_depth', ['6', '12', '18', '24', '32']),
        ('hp_min_samples_leaf', ['1', '5', '10', '25', '50']),
        ('hp_min_samples_split', ['2', '10', '25', '50', '100']),
        ('hp_criterion', ['gini', 'entropy', 'log_loss'])
), centres AS (
    SELECT *, list_position(grid, centre) AS position
    FROM (UNPIVOT search_results_merge ON COLUMNS('^hp_') INTO NAME setting VALUE centre) JOIN grids USING (setting)
    WHERE place = 1
), choices AS (
    SELECT
        experiment,
        setting,
        unnest(if(position IS NULL, [centre], grid[greatest(position - 1, 1):position + 1])) AS choice
    FROM centres
), combinations AS (
    FROM (SELECT experiment, choice AS hp_peso_positivo FROM choices WHERE setting = 'hp_peso_positivo')
    NATURAL JOIN (SELECT experiment, choice AS hp_n_estimators FROM choices WHERE setting = 'hp_n_estimators')
    NATURAL JOIN (SELECT experiment, choice AS hp_max_depth FROM choices WHERE setting = 'hp_max_depth')
    NATURAL JOIN (SELECT experiment, choice AS hp_min_samples_leaf FROM choices WHERE setting = 'hp_min_samples_leaf')
    NATURAL JOIN (SELECT experiment, choice AS hp_min_samples_split FROM choices WHERE setting = 'hp_min_samples_split')
    NATURAL JOIN (SELECT experiment, choice AS hp_criterion FROM choices WHERE setting = 'hp_criterion')
)
SELECT combinations.*, place IS NOT DISTINCT FROM 1 AS is_centre, place IS NOT NULL AS already_run
FROM combinations NATURAL LEFT JOIN search_results_merge
