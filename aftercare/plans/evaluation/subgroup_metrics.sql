-- uses: evaluated_sets
SELECT model_name, attribute, subgroup, n_rows, base_rate, tp, fp, fn, tn, precision, recall, roc_auc, brier
FROM evaluated_sets
WHERE attribute IN ('race', 'payer_code')
