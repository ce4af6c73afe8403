-- uses: evaluated_sets
SELECT
    model_name,
    metric,
    count(value) AS n_folds,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_population,
    stddev_samp(value) AS std_sample
FROM evaluated_sets UNPIVOT INCLUDE NULLS (
    value FOR metric IN (recall, precision, f1, f2, balanced_accuracy, roc_auc, pr_auc, fn, fp)
)
WHERE attribute = 'fold'
GROUP BY ALL
