"""Jobs that evaluate saved model scores on held-out data."""
