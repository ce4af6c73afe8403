-- uses: threshold_sweep
SELECT model_name, criterion, threshold_pct, score, tp, fp, fn, tn
FROM threshold_sweep UNPIVOT (score FOR criterion IN (f1, f2, f05, balanced_accuracy, recall, precision))
QUALIFY row_number() OVER (
    PARTITION BY model_name, criterion ORDER BY round_even(round(score * 10000, 9), 0) DESC, threshold_pct
) = 1
