-- uses: encounter_cells
WITH counted AS (
    SELECT
        column_name,
        count(*) FILTER (coalesce(raw_value, '') IN (
            '', 'None', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', 'NaN', 'nan', '-NaN', '-nan',
            '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        )) AS n_default,
        count(*) FILTER (missing) AS n_adjusted,
        n_adjusted - n_default AS difference
    FROM encounter_cells
    GROUP BY column_name
)
SELECT
    *,
    sum(greatest(-difference, 0)) OVER ()::BIGINT AS total_overcounted,
    sum(greatest(difference, 0)) OVER ()::BIGINT AS total_undetected
FROM counted
WHERE difference <> 0
