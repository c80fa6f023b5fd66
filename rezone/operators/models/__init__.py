"""Statistical models for reallocated results: profiles, clustering, nearest neighbours, regression and raking."""
