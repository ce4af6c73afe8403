-- The scores with a known label and a real probability.
SELECT * FROM model_scores WHERE y IN (0, 1) AND p BETWEEN 0 AND 1
