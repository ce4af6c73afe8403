"""Jobs that score discharge forms and build follow-up worklists from the scores."""
