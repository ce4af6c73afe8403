-- uses: cohort_counts
WITH extremes AS (
    SELECT
        column_name,
        (min(number) - if(min(number) = max(number), 0.5, 0))::DOUBLE AS low,
        (max(number) + if(min(number) = max(number), 0.5, 0))::DOUBLE AS high
    FROM cohort_counts
    WHERE number IS NOT NULL
    GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor(30 * (number - low) / (high - low)), 29)::INT AS bin_no, count(*) AS n_rows
    FROM cohort_counts JOIN extremes USING (column_name)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name,
    bin_no,
    low + bin_no * (high - low) / 30 AS bin_low,
    low + (bin_no + 1) * (high - low) / 30 AS bin_high,
    coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM extremes) LEFT JOIN binned USING (column_name, bin_no)
