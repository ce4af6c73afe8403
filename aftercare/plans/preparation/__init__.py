"""Jobs that prepare the cohort for training: feature engineering, patient-level splits and class balancing."""
