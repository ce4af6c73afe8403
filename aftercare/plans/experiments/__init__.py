"""Jobs that update and query the experiment tracking log."""
